"""Object key helpers: folder prefixes, recency ordering and output file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    unix_micros,
    when,
)

from loadgate.functions.numbers import as_column
from loadgate.functions.times import utc_stamp

BUCKET_ROOT = "/"

# Bucket folder where release summaries are published.
SUMMARY_FOLDER = "Performance_test"
SUMMARY_PREFIX = f"{SUMMARY_FOLDER}/"

_SAFE_NAME_PATTERN = r"[-._A-Za-z0-9\P{ASCII}]++"


def key_folder(key: Column | str) -> Column:
    """Return the key's directory with exactly one trailing slash, or "/" for a top-level key."""
    return concat(regexp_replace(key, r"/*+[^/]*+\z", ""), lit("/"))


def is_under(key: Column | str, folder: Column | str) -> Column:
    """Check whether the key is in the folder or a subfolder. "/" matches the whole bucket."""
    folder = as_column(folder)
    return (folder == BUCKET_ROOT) | as_column(key).startswith(folder)


def newest_first_sort_key() -> Column:
    """Return an ascending sort key that orders objects newest first, breaking ties by object key."""
    return struct((-unix_micros("last_modified")).alias("age"), "object_key")


def stamped_key(
    folder: str, stem: Column | str, ts: Column | str, extension: str
) -> Column:
    """Build the key `<folder>/<stem>_<14-digit UTC timestamp>.<extension>`."""
    return concat(
        lit(f"{folder}/"),
        as_column(stem).cast("string"),
        lit("_"),
        utc_stamp(ts),
        lit(f".{extension}"),
    )


def partition_key(column: str, file_name: str) -> Column:
    """Build `<column>=<escaped value>/<file_name>`, a Spark-readable partition path for any value."""

    def escape(token: Column) -> Column:
        percent_encoded = format_string("%%%02X", F.ascii(token))
        return when(token.rlike(_SAFE_NAME_PATTERN), token).otherwise(percent_encoded)

    tokens = regexp_extract_all(
        col(column).cast("string"), lit(f"(?s){_SAFE_NAME_PATTERN}|."), 0
    )
    escaped = array_join(transform(tokens, escape), "")
    return concat(lit(f"{column}="), escaped, lit(f"/{file_name}"))


def run_key() -> Column:
    """Build the file name `<run_id>.csv`, from which the folder readers parse the run ID."""
    return concat(col("run_id").cast("string"), lit(".csv"))
