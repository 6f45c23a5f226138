"""In-process tests for the command-line interface."""

import os

import pytest

from loadgate.catalog import jobs
from loadgate.cli import GATE_FAILED, main
from tests.support.frames import read_files, collect_sorted_tuples, write_files

HEADER = "Label,90% Line,Error %\n"


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(command.format(tmp=tmp_path).split())


@pytest.fixture
def bucket(tmp_path):
    """Write the input files and return the `gate_one_run` command that reads them.

    In modification time order: three summaries, a non-summary file and the latest run's log.
    """
    contents = {
        "bucket/perf/b.csv": f"{HEADER}home,100,0%\nTotal,100,0%\n",
        "bucket/other/c.csv": f"{HEADER}home,1,0%\n",
        "bucket/perf/a.csv": f"{HEADER}home,120,0%\nTotal,120,0.5%\n",
        "bucket/notes/readme.txt": "not a summary",
        "result.jtl": "label,responseCode\nhome,200\nhome,504\nhome,504\n",
    }
    write_files(tmp_path, contents)
    for mtime, name in enumerate(contents):
        os.utime(tmp_path / name, (mtime, mtime))
    return (
        "gate_one_run --summary-root {tmp}/bucket --log-path {tmp}/result.jtl "
        "--output-root {tmp}/out"
    )


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_limit_options_are_passed_to_gate(spark, run, stored_dir, tmp_path):
    command = f"release_gate_from_logs --data-dir {stored_dir}"
    assert run(f"{command} --check status") == GATE_FAILED
    assert run(command + " --codes 200 --min-deviation-pct -50 --save {tmp}/rows") == 0
    assert (
        spark.read.parquet(str(tmp_path / "rows")).where("errors_5xx > 10").count() > 10
    )


def test_gate_one_run_evaluates_files_and_writes_reports(run, bucket, tmp_path):
    assert run(f"{bucket} --stamp 20250301120000 --check run_verdict") == 0
    (comparison,) = read_files(tmp_path / "out", "comparison.csv").values()
    assert comparison.splitlines()[1:] == ["home,0,100.0,120.0,-20.0,-16.67,FAIL"]
    assert list(read_files(tmp_path / "out", "*.html")) == [
        "bucket=bucket/report_20250301120000.html",
    ]
    assert (
        run(f"{bucket} --prefix other --codes 504 --check run_verdict") == GATE_FAILED
    )


def test_gate_fails_when_log_has_unclosed_quote(run, bucket, tmp_path):
    write_files(
        tmp_path, {"result.jtl": 'label,responseCode\nhome,200\n"home,200\nhome,500\n'}
    )
    assert run(f"{bucket} --check run_verdict") == GATE_FAILED


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"bucket/perf/a.csv": f"{HEADER}home,1,0\nhome,2,0\n"}, "REPEATED_LABEL"),
        ({"bucket/perf/a.csv": "Label\nhome\n"}, "MISSING_COLUMN"),
        ({"result.jtl": "home,200\n"}, "no usable request"),
    ],
)
def test_gate_one_run_raises_on_invalid_input(run, bucket, tmp_path, damage, message):
    write_files(tmp_path, damage)
    with pytest.raises(ValueError, match=message):
        run(bucket)


def test_streaming_job_runs_until_source_is_exhausted(
    spark, run, awkward_dir, tmp_path
):
    polls = spark.read.parquet(f"{awkward_dir}/runner_polls.parquet")
    polls.write.parquet(str(tmp_path / "feed"))
    run(
        "stream_runner_wait_gate --polls {tmp}/feed --runner-label none "
        "--output-root {tmp}/out --save {tmp}/rows"
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "rows")), "action")
    ) == {("OFFLINE",)}


def test_missing_input_is_a_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("run_verdicts")
    assert "--summaries or --data-dir" in capsys.readouterr().err
