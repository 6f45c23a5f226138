"""Live jobs give the batch result, whatever the order of arrival and wherever they are stopped."""

import json
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadgate.reference_sql import statement
from loadgate.sinks.store import Store, read_table
from loadgate.sources.tables import Tables
from loadgate.streaming import arrivals, ci, lines, monitors
from loadgate.streaming.feeds import read_file_stream, replay
from tests.support.frames import (
    to_arrow_table,
    assert_same_rows,
    at,
    collect_dicts,
    rows_to_dicts,
    run_sql,
    stopping_at_commit,
    read_table_rows,
    collect_sorted_tuples,
)

# Each job with the tables that it streams, and those that it looks up.
STREAMING_JOBS = [
    (ci.stream_runner_wait_gate, ["runner_polls"], []),
    (ci.stream_download_match, ["artifact_listings", "report_archives"], []),
    (arrivals.stream_latest_pair, ["store_objects"], []),
    (arrivals.stream_summary_upsert, ["statistics_docs"], []),
    (lines.stream_sample_ingest, ["request_samples"], []),
    (lines.stream_live_verdict, ["request_samples"], []),
    (monitors.stream_label_windows, ["request_samples"], []),
    (monitors.stream_error_alerts, ["request_samples"], []),
    (
        monitors.stream_baseline_breaches,
        ["request_samples"],
        ["test_runs", "run_summaries"],
    ),
]


class FileStreamFeeder:
    def __init__(self, spark, root, name):
        self.name = name
        self.folder = Path(root, name)
        self.files = count()
        self.folder.mkdir()
        self.stream = read_file_stream(spark, name, str(self.folder))

    def deliver(self, rows):
        pq.write_table(
            to_arrow_table(self.name, rows), self.folder / f"{next(self.files)}.parquet"
        )


@pytest.mark.parametrize(("job", "streamed", "static"), STREAMING_JOBS)
def test_stops_lose_and_double_nothing(
    spark, awkward_dir, tmp_path, out, job, streamed, static
):
    feeds = [FileStreamFeeder(spark, tmp_path, name) for name in streamed]
    inputs = [feed.stream for feed in feeds] + [
        *map(Tables(spark, awkward_dir).read, static)
    ]

    def run_with_third(third):
        for feed in feeds:
            feed.deliver(read_table_rows(awkward_dir, feed.name)[third::3])
        return job(*inputs).run(out)

    with stopping_at_commit(1):
        run_with_third(0)
    with stopping_at_commit(2, after=True):
        run_with_third(1)
    expected = run_sql(awkward_dir, statement(job.__name__))
    assert_same_rows(collect_dicts(run_with_third(2).select(*expected[0])), expected)


def test_a_replay_comes_in_several_batches(spark, awkward_dir, out):
    ci.stream_runner_wait_gate(replay(Tables(spark, awkward_dir), "runner_polls")).run(
        out
    )
    assert Store(spark, out).last_batch_id >= 2


def test_tables_without_their_checkpoint_are_not_resumed(spark, tmp_path, out):
    Store(spark, out).commit({}, batch_id=5)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        ci.stream_runner_wait_gate(
            FileStreamFeeder(spark, tmp_path, "runner_polls").stream
        ).start(out)


def test_a_late_earlier_poll_corrects_the_decision(spark, tmp_path, out):
    feed = FileStreamFeeder(spark, tmp_path, "runner_polls")

    def decision_after(poll_no, status):
        body = json.dumps(
            {"runners": [{"status": status, "labels": [{"name": "perf"}]}]}
        )
        feed.deliver(
            rows_to_dicts("wait_id poll_no http_status body", (1, poll_no, 200, body))
        )
        return collect_sorted_tuples(
            ci.stream_runner_wait_gate(feed.stream).run(out), "poll_no action"
        )

    assert decision_after(1, "busy") == [(1, "WAIT")]
    assert decision_after(4, "offline") == [(4, "OFFLINE")]
    assert decision_after(3, "idle") == [(3, "CONTINUE")]


def test_an_alert_is_withdrawn_and_raised_again(spark, tmp_path, out):
    feed = FileStreamFeeder(spark, tmp_path, "request_samples")

    def alerts_after(requests, code):
        feed.deliver(
            rows_to_dicts(
                "run_id ts success response_code", (1, at(), code == "200", code)
            )
            * requests
        )
        return monitors.stream_error_alerts(feed.stream).run(out).count()

    assert alerts_after(2, "500") == 6
    assert alerts_after(198, "200") == 0
    assert alerts_after(1, "404") == 6


def test_a_newer_invalid_document_is_set_aside(spark, tmp_path, out):
    feed = FileStreamFeeder(spark, tmp_path, "statistics_docs")
    bodies = ['{"gone": {}, "a": {}}', '{"a": {}}', "[]"]
    for doc_id, body in enumerate(bodies):
        feed.deliver(
            rows_to_dicts(
                "doc_id run_id arrived_at body", (doc_id, 1, at(doc_id), body)
            )
        )
        summary = arrivals.stream_summary_upsert(feed.stream).run(out)
    assert collect_sorted_tuples(summary, "doc_id label") == [(1, "a")]
    assert collect_sorted_tuples(
        read_table(spark, out, "rejected_documents"), "doc_id"
    ) == [(2,)]


def test_a_row_that_is_a_month_late_still_corrects_its_minute(spark, tmp_path, out):
    feed = FileStreamFeeder(spark, tmp_path, "request_samples")
    for times in ([at(), at(days=30)], [at(1)]):
        feed.deliver({"run_id": 1, "ts": ts} for ts in times)
        windows = monitors.stream_label_windows(feed.stream).run(out)
    assert collect_sorted_tuples(windows, "window_start samples") == [
        (at(), 2),
        (at(days=30), 1),
    ]
    assert not Path(out, "_checkpoint/state").exists()
