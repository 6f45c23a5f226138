"""Resolve not-modified revisit records in a web archive to their original content.

A crawler stores no body for a "304 Not Modified" response. The body comes from the latest earlier
full response for the same URL, provided that their validators match, and the revisit's headers
update the stored headers as they would in a cache (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses headers only. Bodies are shuffled once, when joined to the revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unix_seconds,
    when,
)

from loadgate.llm.frames import KeySalter, digest, checkpoint_and_cleanup
from loadgate.llm.warc_records import header, parse_headers
from loadgate.operators.folds import highest
from loadgate.operators.ordered import with_running_aggregates

# Headers that a 304 may update. Excludes those describing the stored bytes or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid)(=|$)"
# Each URL's captures are split into time buckets of this many seconds and scanned in parallel.
_TIME_BUCKET_S = 600


def canonical_url(url: Column) -> Column:
    """Strip the scheme, user info, `www.`, default port, fragment and tracking parameters.

    The host is lowercased, an empty path becomes `/`, and the remaining parameters are sorted.
    """
    stripped = regexp_replace(
        trim(url), r"(?is)^https?://(?:[^/?#@]*@)?(?:www\.)?|#.*", ""
    )
    host = regexp_replace(
        regexp_extract(stripped, "^[^/?]*", 0), r"\.?(?::80|:443)?$", ""
    )
    path = regexp_extract(stripped, "^[^/?]*/?([^?]*)", 1)
    parameters = F.filter(
        split(regexp_extract(stripped, r"(?s)\?(.*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return concat(lower(host), lit("/"), path, query)


def merge_headers(cached: Column, incoming: Column) -> Column:
    """Append the permitted `incoming` headers to `cached`, replacing those with the same name."""
    updates = F.filter(
        incoming, lambda field: lower(field["name"]).isin(*PERMITTED_HEADERS)
    )
    names = transform(updates, lambda field: lower(field["name"]))
    unchanged = F.filter(
        cached, lambda field: ~array_contains(names, lower(field["name"]))
    )
    return concat(unchanged, updates)


def _capture_key() -> Column:
    """Hash the headers to identify a record even if its id is missing or duplicated."""
    return digest(concat_ws("\n", "warc_head", "http_head")).alias("capture")


def _is_full_response() -> Column:
    return expr("type = 'response' AND status = 200 AND complete").eqNullSafe(True)


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, without their bodies."""
    has_profile = header("warc_head", "WARC-Profile").endswith("/server-not-modified")
    is_revisit = col("type").isin("revisit", "response") & (
        (col("status") == 304) | has_profile
    )
    validators = struct(
        regexp_replace(header("http_head", "ETag"), "^W/", "").alias("etag"),
        header("http_head", "Last-Modified").alias("modified"),
    )
    return checkpoint_and_cleanup(
        records.where(_is_full_response() | is_revisit).select(
            _capture_key(),
            "record_id",
            "url",
            canonical_url(col("url")).alias("canonical_url"),
            "date",
            _is_full_response().alias("is_full"),
            validators.alias("validators"),
            when(~_is_full_response(), col("http_head")).alias("fresh_head"),
            monotonically_increasing_id().alias("row_no"),
        )
    )


def _with_original(captures: DataFrame) -> DataFrame:
    """Return each revisit with its `outcome` and the latest earlier full response as `original`."""
    has_join_keys = isnotnull("canonical_url") & isnotnull("date")
    response = when(
        col("is_full"), struct("date", "record_id", "capture", "validators")
    )
    as_of_df = with_running_aggregates(
        captures.where(has_join_keys),
        by=["canonical_url"],
        order=["date", "is_full", "row_no"],
        block=floor(unix_seconds("date") / _TIME_BUCKET_S),
        before={"original": highest(response)},
    )
    validators_match = coalesce(
        col("validators.etag") == col("original.validators.etag"),
        col("validators.modified") == col("original.validators.modified"),
    )
    outcome = (
        when(~has_join_keys, "MALFORMED")
        .when(isnull("original"), "NO_EARLIER_RESPONSE")
        .when(validators_match, "VALIDATED")
        .when(isnull(coalesce("validators.etag", "validators.modified")), "UNVALIDATED")
        .otherwise("VALIDATOR_MISMATCH")
    )
    all_captures = as_of_df.unionByName(
        captures.where(~has_join_keys), allowMissingColumns=True
    )
    return all_captures.where(~col("is_full")).withColumn("outcome", outcome)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, the output of `parse_records`.

    These are the revisit and response records with status 304 or the server-not-modified profile.
    Each is matched to its original: the latest strictly earlier complete 200 response for the same
    `canonical_url`, with ties broken by the highest record id. The `outcome` is one of:

    - VALIDATED: ETags match by weak comparison or, if either is missing, `Last-Modified` matches.
    - UNVALIDATED: the revisit has no validator to check against the original.
    - VALIDATOR_MISMATCH: the revisit's validator is different or missing in the original.
    - NO_EARLIER_RESPONSE: no original was found.
    - MALFORMED: the revisit is missing its URL or date.

    Only the first two get the original's `payload` and the merged `headers`. Duplicate revisits
    each produce a row, while responses are deduplicated. Other records and columns are ignored,
    and empty input returns an empty result.
    """
    is_resolved = col("outcome").isin("VALIDATED", "UNVALIDATED")
    # Unresolved revisits join on their own capture key, which matches no body and avoids a hot key.
    join_key = when(is_resolved, col("original.capture")).otherwise(col("capture"))
    revisits = checkpoint_and_cleanup(
        _with_original(_select_captures(records)).withColumn("capture", join_key)
    )

    salter = KeySalter(
        revisits.groupBy("capture").agg(count("*").alias("n_rows")), ["capture"]
    )
    responses = records.where(_is_full_response()).select(
        _capture_key(), "http_head", "payload"
    )
    bodies = salter.replicate(responses).dropDuplicates(salter.on)
    joined = salter.scatter(revisits, ["row_no"]).join(bodies, salter.on, "left")
    revisit_headers = parse_headers(coalesce("fresh_head", lit("")))
    return joined.withColumn("fresh", revisit_headers).select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        merge_headers(parse_headers("http_head"), col("fresh")).alias("headers"),
        "payload",
    )
