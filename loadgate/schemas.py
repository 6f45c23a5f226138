"""Column names, types and the headers under which they appear in files."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A column with its CSV header and, for metrics, its name in a statistics document."""

    name: str
    type: str
    header: str
    json_name: str | None = None


def ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


# Label of the summary row that covers a whole run.
TOTAL_LABEL = "Total"

# Columns of a request log, in the load tool's default order.
SAMPLE_FIELDS = (
    Field("ts", "timestamp", "timeStamp"),
    Field("elapsed_ms", "bigint", "elapsed"),
    Field("label", "string", "label"),
    Field("response_code", "string", "responseCode"),
    Field("response_message", "string", "responseMessage"),
    Field("thread_name", "string", "threadName"),
    Field("data_type", "string", "dataType"),
    Field("success", "boolean", "success"),
    Field("failure_message", "string", "failureMessage"),
    Field("bytes", "bigint", "bytes"),
    Field("sent_bytes", "bigint", "sentBytes"),
    Field("group_threads", "int", "grpThreads"),
    Field("all_threads", "int", "allThreads"),
    Field("url", "string", "URL"),
    Field("latency_ms", "bigint", "Latency"),
    Field("idle_ms", "bigint", "IdleTime"),
    Field("connect_ms", "bigint", "Connect"),
)

# Metrics of a run summary, in published order.
METRIC_FIELDS = (
    Field("samples", "bigint", "Samples", "sampleCount"),
    Field("error_count", "bigint", "errorCount", "errorCount"),
    Field("error_pct", "double", "Error %", "errorPct"),
    Field("avg_ms", "double", "Average", "meanResTime"),
    Field("min_ms", "double", "Min", "minResTime"),
    Field("max_ms", "double", "Max", "maxResTime"),
    Field("p90_ms", "double", "90% Line", "pct1ResTime"),
    Field("p95_ms", "double", "95% Line", "pct2ResTime"),
    Field("p99_ms", "double", "99% Line", "pct3ResTime"),
    Field("throughput", "double", "throughput", "throughput"),
    Field("received_kb_s", "double", "receivedKBytesPerSec", "receivedKBytesPerSec"),
    Field("sent_kb_s", "double", "sentKBytesPerSec", "sentKBytesPerSec"),
)

SUMMARY_FIELDS = (Field("label", "string", "Label"), *METRIC_FIELDS)

# Columns of a release comparison, in published order.
COMPARISON_FIELDS = (
    Field("label", "string", "Label"),
    Field("errors_5xx", "bigint", "Sum of 5xx Error Count"),
    Field("p90_previous", "double", "90% Line Previous Release"),
    Field("p90_current", "double", "90% Line Current Release"),
    Field("p90_difference", "double", "90% Line Difference"),
    Field("deviation_pct", "double", "% Response Time Deviation"),
    Field("status", "string", "Status"),
)

# Published summaries store the error rate as its original string, such as "0.50%".
_PUBLISHED_SUMMARY_FIELDS = [
    field._replace(type="string") if field.name == "error_pct" else field
    for field in SUMMARY_FIELDS
]

TABLE_SCHEMAS = {
    "request_samples": f"run_id bigint, sample_seq bigint, {ddl(SAMPLE_FIELDS)}",
    "test_runs": (
        "run_id bigint, suite string, started_at timestamp, release_tag string, "
        "target_host string, users int, rampup_s int, duration_s int"
    ),
    "run_summaries": f"run_id bigint, row_pos bigint, {ddl(_PUBLISHED_SUMMARY_FIELDS)}",
    "store_objects": (
        "bucket string, object_key string, last_modified timestamp, size_bytes bigint, "
        "run_id bigint"
    ),
    "log_files": "file_id bigint, run_id bigint, arrived_at timestamp, content string",
    "log_lines": "run_id bigint, line_no bigint, line string",
    "summary_files": "file_id bigint, run_id bigint, arrived_at timestamp, content string",
    "statistics_docs": "doc_id bigint, run_id bigint, arrived_at timestamp, body string",
    "artifact_listings": (
        "listing_id bigint, run_id bigint, fetched_at timestamp, http_status int, body string"
    ),
    "report_archives": "archive_path string, fetched_at timestamp, http_status int, content binary",
    "runner_polls": (
        "wait_id bigint, poll_no bigint, polled_at timestamp, http_status int, body string"
    ),
}
