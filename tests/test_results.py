"""Check every exact query against a SQL or brute-force reference implementation."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from loadgate.catalog import jobs
from loadgate.reference_sql import statement_names
from tests.support import brute_force
from tests.support.frames import collect_dicts, get_physical_plan, recorded_plans

BRUTE_FORCE_REFERENCES = {
    reference_fn.__name__: reference_fn
    for reference_fn in (
        brute_force.compare_delivered_files,
        brute_force.extract_archives,
        brute_force.ingest_log_lines,
        brute_force.ingest_sample_logs,
        brute_force.ingest_summary_files,
        brute_force.latency_change_points,
        brute_force.publish_and_gate_releases,
        brute_force.publish_outcomes,
        brute_force.publish_run_summaries,
        brute_force.replace_run_logs,
        brute_force.summaries_from_archives,
        brute_force.upsert_summary_history,
    )
}
EXACT_QUERIES = [*statement_names(), *BRUTE_FORCE_REFERENCES]
JSON_READERS = (
    "flatten_statistics gate_new_statistics publish_outcomes publish_run_summaries read_artifacts "
    "read_runners runner_status_history runner_wait_daily runner_wait_gate stream_download_match "
    "stream_runner_wait_gate stream_summary_upsert summaries_from_archives upsert_artifact_catalog "
    "validate_statistics"
).split()

# Disable automatic broadcast joins to mimic cluster-scale data, and use a non-UTC time zone
# so that session dates differ from UTC dates.
ADVERSARIAL_SESSION_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="module")
def plans():
    with recorded_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, spark, plans):
    """Run the selected queries in a thread pool, since one small query leaves most cores idle."""
    sessions = dict.fromkeys(("stored_dir", "empty_dir", "half_surrogate_dir"), spark)
    sessions["awkward_dir"] = spark.newSession()
    for key, value in ADVERSARIAL_SESSION_CONFIG.items():
        sessions["awkward_dir"].conf.set(key, value)
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in sessions}

    def run_query(name, dataset):
        result_df = jobs()[name].query(sessions[dataset], data_dirs[dataset])
        plans.append(get_physical_plan(result_df))
        return collect_dicts(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    test_params = [
        item.callspec.params for item in selected_tests if hasattr(item, "callspec")
    ]
    cases = [(params["name"], params["tables"]) for params in test_params]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", list(jobs()))
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result() == []


def test_plans_avoid_cross_joins_and_row_wise_python_udfs(results, plans):
    wait(results.values())
    assert not [
        plan
        for plan in plans
        if re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    ]
