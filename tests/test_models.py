"""Tests that the models recover injected patterns or match a reference implementation."""

import math
import random
from statistics import median

import numpy as np
import pandas as pd
from hypothesis import settings
from pyspark.sql.functions import explode, expr, lit

from loadgate.analytics.baseline_chain import accepted_baseline_chain
from loadgate.analytics.trends import rolling_baseline_comparison
from loadgate.models.anomalies import anomalous_runs
from loadgate.models.clusters import label_profile_clusters
from loadgate.models.co_regression import co_regression_groups
from loadgate.models.early_failure import early_failure_model, score_early_failure
from loadgate.models.slowdown_factors import run_slowdown_factors
from loadgate.models.templates import failure_message_templates
from loadgate.reference_sql import statement
from loadgate.sources.tables import Tables
from tests.support.brute_force import (
    group_rows,
    nearest_rank_percentile,
    load_timed_samples,
)
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_dicts,
    run_sql,
    table,
    collect_sorted_tuples,
)


def make_run_history(spark, p90s, hours_apart=24):
    """Build the runs and summaries of one suite from a list with one `{label: p90}` per run."""
    run_rows = [
        (run_id, "s", "host", at(hours=run_id * hours_apart))
        for run_id in range(len(p90s))
    ]
    summary_rows = [
        (run_id, pos, *row)
        for run_id, p90_by_label in enumerate(p90s)
        for pos, row in enumerate(p90_by_label.items())
    ]
    return (
        table(spark, "test_runs", "run_id suite target_host started_at", *run_rows),
        table(spark, "run_summaries", "run_id row_pos label p90_ms", *summary_rows),
    )


def test_baselines_carry_across_block_boundaries(spark):
    rng = random.Random(3)
    p90s = [100 + 8 * math.sin(n / 150) + rng.random() * 12 for n in range(9000)]
    inputs = make_run_history(spark, [{"a": p90} for p90 in p90s], hours_apart=3)

    expected, baseline_id = [(0, None, True)], 0
    for run_id, p90 in list(enumerate(p90s))[1:]:
        accepted = (p90s[baseline_id] - p90) / p90 * 100 >= -10
        expected.append((run_id, baseline_id, accepted))
        baseline_id = run_id if accepted else baseline_id
    assert {accepted for *_, accepted in expected} == {True, False}
    assert (
        collect_sorted_tuples(
            accepted_baseline_chain(*inputs), "run_id baseline_run_id accepted"
        )
        == expected
    )

    medians = [
        (run_id, median(p90s[max(run_id - 5, 0) : run_id]))
        for run_id in range(1, len(p90s))
    ]
    assert collect_sorted_tuples(
        rolling_baseline_comparison(*inputs), "run_id baseline_ms"
    ) == [
        (0, None),
        *medians,
    ]


def test_linking_labels_requires_two_co_regressions(spark):
    one_off_labels = [f"once {n}" for n in range(300)]
    regressed_groups = [
        "ab",
        "ab",
        "bc",
        "bc",
        "cd",
        "xyz",
        "xyz",
        ["a", "x", *one_off_labels],
    ]
    labels = {label for group in regressed_groups for label in group}
    p90s = []
    for group in regressed_groups:
        p90s += [
            dict.fromkeys(labels, 100.0),
            dict.fromkeys(labels, 100.0) | dict.fromkeys(group, 150.0),
        ]
    actual = collect_sorted_tuples(
        co_regression_groups(*make_run_history(spark, p90s)),
        "label group_label group_size",
    )
    singletons = [(label, label, 1) for label in ["d", *one_off_labels]]
    assert actual == sorted(
        [
            *[(label, "a", 3) for label in "abc"],
            *[(label, "x", 3) for label in "xyz"],
            *singletons,
        ]
    )


def median_polish(data_dir, sweeps):
    points = run_sql(
        data_dir,
        f"SELECT suite, run_id, label, p90_ms FROM ({statement('_series_steps')})",
    )
    for point in points:
        point["run_factor"] = 1.0
    sweep_steps = [
        (("suite", "label"), "typical_ms", "run_factor"),
        (("run_id",), "run_factor", "typical_ms"),
    ]
    for key_columns, fitted_column, fixed_column in sweep_steps * sweeps:
        for group in group_rows(points, *key_columns).values():
            effect = median(
                math.log(point["p90_ms"] / point[fixed_column]) for point in group
            )
            for point in group:
                point[fitted_column] = math.exp(effect)
    return [
        p | {"own_factor": p["p90_ms"] / p["typical_ms"] / p["run_factor"]}
        for p in points
    ]


def test_slowdown_factors_match_median_polish(spark, data_dir):
    tables = Tables(spark, data_dir)
    result = run_slowdown_factors(tables.runs, tables.summaries)
    assert_same_rows(collect_dicts(result), median_polish(data_dir, sweeps=10))


def test_slowdown_factors_are_unchanged_when_suite_exceeds_task_limit(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    expected = median_polish(awkward_dir, sweeps=10)
    suite_sizes = sorted(map(len, group_rows(expected, "suite").values()))
    result = run_slowdown_factors(
        tables.runs, tables.summaries, points_per_task=suite_sizes[-3]
    )
    assert_same_rows(collect_dicts(result), expected)


def test_clusters_are_compact_and_deterministic(spark, data_dir):
    tables = Tables(spark, data_dir)
    result = label_profile_clusters(tables.samples, tables.runs)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        label_profile_clusters(tables.samples.repartition(5), tables.runs)
    )

    expected_profiles = [
        {"suite": suite, "label": label, "p50_ms": nearest_rank_percentile(rows, 50)}
        | {"p90_ms": nearest_rank_percentile(rows, 90)}
        | {"failure_share": sum(row["success"] is False for row in rows) / len(rows)}
        for (suite, label), rows in group_rows(
            load_timed_samples(data_dir), "suite", "label"
        ).items()
        if len(rows) >= 30
    ]
    assert_same_rows(collect_dicts(result.drop("cluster_id")), expected_profiles)

    result_pdf = pd.DataFrame(collect_dicts(result))
    log_p50 = np.log1p(result_pdf.p50_ms)
    features = np.column_stack(
        [log_p50, np.log1p(result_pdf.p90_ms) - log_p50, result_pdf.failure_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result_pdf.cluster_id == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result_pdf.cluster_id).all()
    assert squared_distances.min(axis=1).sum() <= (features**2).sum() / 2


def test_labels_with_identical_profiles_form_one_cluster(spark):
    runs = table(spark, "test_runs", "run_id suite", (1, "s"))
    samples = table(
        spark,
        "request_samples",
        "run_id label elapsed_ms",
        *[(1, "a", 5), (1, "b", 5)] * 30,
    )
    assert collect_sorted_tuples(
        label_profile_clusters(samples, runs), "label cluster_id"
    ) == [("a", 0), ("b", 0)]


def test_early_failure_model_beats_the_base_rate_on_held_out_runs(
    spark, data_root, out
):
    tables = Tables(spark, str(data_root / "sf0.1"))
    predictions = pd.DataFrame(
        collect_dicts(early_failure_model(tables.samples, tables.runs, out))
    )
    runs = pd.DataFrame(run_sql(tables.data_dir, statement("_judged_runs"))).query(
        "samples > 0"
    )
    held_out_runs = runs.sort_values(["started_at", "run_id"]).groupby("suite").tail(1)
    assert dict(zip(predictions.run_id, predictions.broke_limit)) == dict(
        zip(held_out_runs.run_id, held_out_runs.total_5xx > 1)
    )
    base_rate = (runs.drop(held_out_runs.index).total_5xx > 1).mean()
    brier_score = ((predictions.probability - predictions.broke_limit) ** 2).mean()
    assert predictions.probability.between(0, 1).all()
    assert brier_score <= 0.75 * ((base_rate - predictions.broke_limit) ** 2).mean()


def test_late_errors_in_held_out_runs_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    columns = "run_id probability"
    expected = early_failure_model(tables.samples, tables.runs, str(tmp_path / "whole"))
    held_out_runs = tables.runs.join(expected.select("run_id"), "run_id")
    late_errors = held_out_runs.select(
        "run_id",
        expr("started_at + INTERVAL 30 SECONDS").alias("ts"),
        explode(lit(["500"] * 3)).alias("response_code"),
    )
    samples_with_errors = tables.samples.unionByName(
        late_errors, allowMissingColumns=True
    )
    retrained = early_failure_model(
        samples_with_errors, tables.runs, str(tmp_path / "worse")
    )
    assert collect_sorted_tuples(retrained, columns) == collect_sorted_tuples(
        expected, columns
    )
    scored = score_early_failure(
        samples_with_errors, held_out_runs, str(tmp_path / "whole")
    )
    assert collect_sorted_tuples(scored, columns) == collect_sorted_tuples(
        expected, columns
    )


def test_early_failure_model_handles_minimal_training_data(spark, out):
    runs = table(
        spark, "test_runs", "run_id suite started_at", (1, "s", at()), (2, "s", at(1))
    )
    samples = table(
        spark,
        "request_samples",
        "run_id ts response_code",
        (1, at(), "200"),
        (2, None, "200"),
    )
    assert collect_sorted_tuples(
        early_failure_model(samples, runs.where("run_id = 1"), out), "probability"
    ) == [
        (0.5,),
    ]
    assert collect_sorted_tuples(
        early_failure_model(samples, runs, out), "run_id probability"
    ) == [(2, 0.333333)]


def test_injected_anomalies_are_detected(spark):
    rng, rows = random.Random(4), []
    slow_run = 3
    failing_run = 7
    drifting_run = 11
    low_throughput_run = 15
    tail_latency_run = 19
    for run_id in range(21):
        for seq in range(60 if run_id == low_throughput_run else 300):
            offset_s = rng.uniform(0, 150)
            factor = {slow_run: 2.5, drifting_run: math.exp((offset_s - 75) / 100)}.get(
                run_id, 1
            )
            factor *= 20 if run_id == tail_latency_run and seq % 60 == 0 else 1
            is_error = run_id == failing_run and seq % 4 == 0
            elapsed_ms = round(rng.lognormvariate(5, 0.4) * factor)
            rows.append(
                (
                    run_id,
                    seq,
                    at(offset_s),
                    elapsed_ms,
                    not is_error,
                    "503" if is_error else "200",
                )
            )
    columns = "run_id sample_seq ts elapsed_ms success response_code"
    samples = table(spark, "request_samples", columns, *rows)
    run_rows = [(run_id, "alone" if run_id == 20 else "s") for run_id in range(22)]
    runs = table(spark, "test_runs", "run_id suite", *run_rows)
    scores = anomalous_runs(samples, runs, table(spark, "run_summaries"))
    scores_by_run = {row["run_id"]: row for row in collect_dicts(scores)}
    assert {
        run_id: row["top_trait"]
        for run_id, row in scores_by_run.items()
        if row["is_anomalous"]
    } == {
        slow_run: "median_latency",
        failing_run: "server_errors",
        drifting_run: "latency_drift",
        low_throughput_run: "throughput",
        tail_latency_run: "latency_tail",
    }
    assert (
        scores_by_run[low_throughput_run]["top_z"]
        < 0
        < scores_by_run[slow_run]["top_z"]
    )
    assert {
        (scores_by_run[run_id]["score"], scores_by_run[run_id]["is_anomalous"])
        for run_id in (20, 21)
    } == {(None, None)}


def test_anomaly_scoring_handles_two_single_request_runs(spark):
    samples = table(spark, "request_samples", "run_id elapsed_ms", (1, 100), (2, 150))
    runs = table(spark, "test_runs", "run_id suite", (1, "s"), (2, "s"))
    scores = anomalous_runs(samples, runs, table(spark, "run_summaries"))
    assert collect_sorted_tuples(scores, "run_id is_anomalous") == [
        (1, False),
        (2, False),
    ]


def test_every_run_has_finite_or_null_anomaly_score(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    scores = collect_sorted_tuples(
        anomalous_runs(tables.samples, tables.runs, tables.summaries), "run_id score"
    )
    assert [(run_id,) for run_id, _ in scores] == collect_sorted_tuples(
        tables.runs, "run_id"
    )
    assert all(score is None or math.isfinite(score) for _, score in scores)


def test_templates_mask_variable_tokens_and_distinguish_error_types(spark):
    # The messages and stack traces are synthetic.
    trace_template = "\tat shop.<*>.Desk.call(line <*>)"
    cases = {None: ("", None), "?!": ("?!", None), "Bad Gateway": ("Bad Gateway", None)}
    cases["Bad Request"] = ("Bad Request", None)
    user_by_resource = {"carts": "ann", "menüs": "bo", "fares": "cy", "seats": "di"}
    for n, (resource, user) in enumerate(user_by_resource.items()):
        trace = "".join(
            f"\n\tat shop.{resource}.Desk.call(line {line})"
            for line in range(n * 400 + 1)
        )
        cases |= {
            f"No entry {n}a7 among the {resource}": (
                "No entry <*> among the <*>",
                None,
            ),
            f"User {user} may not read {resource} today": (
                "User <*> may not read <*> today",
                None,
            ),
            f"Link to the {resource} refused": ("Link to the <*> refused", None),
            f"Link to the {resource} reset": ("Link to the <*> reset", None),
            f"Took {n} ms{trace}\nCaused by: full disk": (
                "Took <*> ms\nCaused by: full disk",
                trace_template,
            ),
        }
    rows = [(1, seq, False, message) for seq, message in enumerate(cases)]
    columns = "run_id sample_seq success failure_message"
    samples = table(spark, "request_samples", columns, *rows * 2, (2, 0, True, "x"))
    actual = collect_sorted_tuples(
        failure_message_templates(samples), "sample_seq template trace_template"
    )
    assert actual == [(seq, *templates) for seq, templates in enumerate(cases.values())]


def test_templates_cover_all_stored_failures_with_low_cardinality(spark, stored_dir):
    samples = Tables(spark, stored_dir).samples
    result = failure_message_templates(samples)
    assert collect_sorted_tuples(result, "run_id sample_seq") == collect_sorted_tuples(
        samples.where("NOT success").distinct(), "run_id sample_seq"
    )
    assert (
        len(set(collect_sorted_tuples(result, "template")))
        < len(set(collect_sorted_tuples(samples, "failure_message"))) / 10
    )
