"""Release gate rules. A missing metric never passes its check."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, signum, struct, trim, when

from loadgate.functions.numbers import as_column
from loadgate.limits import DEFAULT_LIMITS, GateLimits

PASS = "PASS"
FAIL = "FAIL"

# Report cell fill colors, as RGB hex codes.
FILL_COLORS = {"RED": "FF0000", "AMBER": "FFBF00", "GREEN": "00FF00"}

FAILURE_CLASSES = ("counted_5xx", "other_5xx", "non_http", "client_4xx", "other_failed")


def is_server_error(limits: GateLimits = DEFAULT_LIMITS) -> Column:
    """Return whether a sample's response code is in `limits.codes`, by exact string match."""
    return col("response_code").isin(*limits.codes)


def is_failed() -> Column:
    """Return whether the load tool marked a sample as failed, regardless of its response code."""
    return ~col("success")


def failure_class(limits: GateLimits = DEFAULT_LIMITS) -> Column:
    """Return the first of `FAILURE_CLASSES` that matches a sample, or null if none does."""
    code = col("response_code")
    return (
        when(is_server_error(limits), "counted_5xx")
        .when(trim(code).rlike(r"^5[0-9]{2}\z"), "other_5xx")
        .when(code.startswith("Non HTTP response code"), "non_http")
        .when(trim(code).rlike(r"^4[0-9]{2}\z"), "client_4xx")
        .when(is_failed(), "other_failed")
    )


def latency_difference(previous: Column | str, current: Column | str) -> Column:
    """Return the latency difference in milliseconds, positive if the current release is faster."""
    return as_column(previous) - as_column(current)


def deviation_pct(previous: Column | str, current: Column | str) -> Column:
    """Return the latency difference as a percentage of the *current* latency.

    A limit of -10 therefore allows a slowdown of about 11.1 percent. If the current latency is
    zero, the result is infinity with the sign of the difference, or null if that is also zero.
    """
    difference = latency_difference(previous, current)
    current = as_column(current)
    return when(current != 0, difference / current * 100).when(
        difference != 0, signum(difference) * float("inf")
    )


def within_limit(
    deviation: Column | str, limits: GateLimits = DEFAULT_LIMITS
) -> Column:
    """Return whether an unrounded deviation is within the limit; false for null and NaN."""
    deviation = as_column(deviation)
    return coalesce(
        deviation.between(limits.min_deviation_pct, float("inf")), lit(False)
    )


def is_regression(
    deviation: Column | str, limits: GateLimits = DEFAULT_LIMITS
) -> Column:
    """Return whether an unrounded deviation violates the limit; null for null input."""
    return as_column(deviation) < limits.min_deviation_pct


def _pass_if(condition: Column) -> Column:
    return when(condition, PASS).otherwise(FAIL)


def label_status(
    error_count: Column | str,
    deviation: Column | str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> Column:
    """Pass a label only if it has no server errors and an unrounded deviation within the limit."""
    return _pass_if((as_column(error_count) == 0) & within_limit(deviation, limits))


def strict_verdict(
    error_pct: Column | str,
    total_5xx: Column | str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> Column:
    """Pass a run only if it is within both error limits. Latency is not considered."""
    return _pass_if(
        (as_column(error_pct) <= limits.max_error_pct)
        & (as_column(total_5xx) <= limits.max_5xx)
    )


def lenient_verdict(
    error_pct: Column | str,
    total_5xx: Column | str,
    limits: GateLimits = DEFAULT_LIMITS,
) -> Column:
    """Pass a run only if its error rate is known and it is within at least one error limit."""
    error_rate = as_column(error_pct)
    within_either = (error_rate <= limits.max_error_pct) | (
        as_column(total_5xx) <= limits.max_5xx
    )
    return _pass_if(error_rate.isNotNull() & ~error_rate.isNaN() & within_either)


VERDICT_POLICIES = {"strict": strict_verdict, "lenient": lenient_verdict}


def deviation_band(
    rounded_deviation: Column | str, limits: GateLimits = DEFAULT_LIMITS
) -> Column:
    """Return `struct(band, fill)` for the deviation shown in the report; null for null input.

    Color uses the rounded value and status the unrounded one, so -10.004 fails but shows as amber.
    """

    def build_band(name: str) -> Column:
        return struct(lit(name).alias("band"), lit(FILL_COLORS[name]).alias("fill"))

    deviation = as_column(rounded_deviation)
    return (
        when(deviation < limits.min_deviation_pct, build_band("RED"))
        .when(deviation < 0, build_band("AMBER"))
        .when(deviation <= float("inf"), build_band("GREEN"))
    )


def verdict_fill(verdict: Column | str) -> Column:
    return when(as_column(verdict) == PASS, FILL_COLORS["GREEN"]).otherwise(
        FILL_COLORS["RED"]
    )
