from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import (
    collect_dicts,
    get_physical_plan,
    recorded_plans,
    collect_sorted_tuples,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    generator = TextGenerator()
    clean_texts = [generator.text() for _ in range(120)]
    duplicate_line = clean_texts[0].split("\n")[0]
    unique_text = generator.text()
    injected_texts = {
        200: generator.junk(1),
        201: clean_texts[1],
        202: f"{duplicate_line}\n{unique_text}",
        203: clean_texts[2].replace("\n", " "),
        204: generator.text(3000),
        None: generator.text(),
    }
    texts = dict(enumerate(clean_texts + EDGE_CASE_TEXTS)) | injected_texts
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3]) for i, text in texts.items()
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[5]]))
    schema, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = collect_dicts(docs_df)

    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in outputs.items()
    }
    assert id_counts["quality_rules"] == Counter(
        [*range(120), 5, 201, 202, 203, 204, None]
    )
    assert id_counts["quality_rules"] - id_counts["line_dedup"] == {201: 1}
    assert [row["text"] for row in outputs["line_dedup"] if row["doc_id"] == 202] == [
        unique_text
    ]
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {5: 1, 203: 1}
    assert id_counts["source_mix"].keys() <= id_counts["near_dedup"].keys()
    assert set(id_counts["source_mix"].values()) == {1, 2}
    assert id_counts["sentencepiece"] == id_counts["source_mix"]
    assert all(
        row["lossless"] and row["n_tokens"] > 50 for row in outputs["sentencepiece"]
    )


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "ids" in result_df.columns


def test_tokenisation_uses_one_python_worker_per_task(spark):
    docs_df = documents(
        spark, ["plain words", None, "the space mark \u2581 comes back as a space"]
    )
    with recorded_plans() as plans:
        result_df = corpus_pipeline.tokenise(spark, docs_df, "")
        plans.append(get_physical_plan(result_df))
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
    assert result_df.columns == [
        *docs_df.drop("text").columns,
        "ids",
        "n_tokens",
        "lossless",
    ]
    assert collect_sorted_tuples(result_df, "doc_id lossless") == [
        (0, True),
        (1, True),
        (2, False),
    ]
