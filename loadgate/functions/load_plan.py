"""Load plan settings for a run, with defaults applied."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, unix_micros

from loadgate.functions.times import SECOND

# Load plan defaults for settings that a run does not specify.
PLAN_DEFAULTS = {"users": 10, "rampup_s": 10, "duration_s": 150}


def get_plan_setting(setting: str) -> Column:
    return coalesce(setting, lit(PLAN_DEFAULTS[setting]))


def micros_after_start(seconds: Column) -> Column:
    """Return a run's `started_at` plus `seconds`, in epoch microseconds."""
    return unix_micros("started_at") + seconds.cast("bigint") * SECOND
