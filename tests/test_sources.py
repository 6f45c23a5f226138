"""Tests for the file and API response readers. All inputs, valid or corrupt, are synthetic."""

import os
import random
from hashlib import sha256

import pytest

from loadgate.sources.archives import unpack_archives
from loadgate.sources.artifacts import read_artifacts
from loadgate.sources.folders import read_archives, read_deliveries, read_statistics
from loadgate.sources.objects import list_objects
from loadgate.sources.runners import read_runners
from loadgate.sources.statistics import statistics_rows, validate_statistics
from tests.support.awkward import LONE_SURROGATE_JSON, zipped
from tests.support.frames import (
    at,
    recorded_plans,
    settings,
    table,
    collect_sorted_tuples,
    write_files,
)


def files(spark, table_name, *contents):
    return table(spark, table_name, "file_id content", *enumerate(contents))


def documents(spark, *bodies):
    return table(spark, "statistics_docs", "doc_id body", *enumerate(bodies))


def test_lone_surrogate_decodes_to_replacement_character(spark):
    body = r'{"\\ud83d": {}, "\\\udc00\ud83d\ude00\uD83D": {}}'
    result_df = statistics_rows(documents(spark, LONE_SURROGATE_JSON, body))
    labels = [
        label
        for _, _, label in collect_sorted_tuples(result_df, "doc_id row_pos label")
    ]
    assert labels == ["a\ufffd", "a?", "\\ud83d", "\\\ufffd😀\ufffd"]


def test_validate_statistics_classifies_invalid_documents(spark):
    expected_errors = {
        '{"a": {}}': None,
        '{"a": 1, "a": {"x": 1, "x": 2}}': None,
        '{"a": {}, "a": 1}': "BAD_ENTRY",
        '{"a": "{}"}': "BAD_ENTRY",
        '"{\\"a\\": {}}"': "NOT_OBJECT",
        " { } ": "EMPTY",
        '{"a": {}} {}': "NOT_JSON",
        '{"a": {}},"b"]': "NOT_JSON",
        '{"a": {},}': "NOT_JSON",
        '{"a": {"errorPct": NaN}}': "NOT_JSON",
        " ": "NOT_JSON",
    }
    result_df = validate_statistics(documents(spark, *expected_errors))
    assert collect_sorted_tuples(result_df, "doc_id problem") == list(
        enumerate(expected_errors.values())
    )


def test_reads_valid_documents_exceeding_parser_limits(spark):
    long_key = "k" * 60_000
    other_key = "k" * 30_000 + "a"
    payloads = [
        f'"{"x" * 21_000_000}"',
        "1" * 5000,
        f'{{"{long_key}": 1}}',
        *(
            '{"]": [1, ' * depth + "{}" + ", []]}" * depth
            for depth in (31, 62, 63, 600, 20_000)
        ),
    ]
    bodies = [
        f'{{"b": {{"errorPct": [{x}], "sampleCount": 2}}, "a": {{}}}}' for x in payloads
    ]
    expected = [
        (i, *row) for i in range(len(bodies)) for row in [(0, "b", 2), (1, "a", None)]
    ]
    long_labels = (long_key, "Total", other_key, "a", f"\\u006b{long_key[1:]}")
    entries = (
        f'"{label}" : {{"sampleCount": {n}}}' for n, label in enumerate(long_labels)
    )
    result_df = statistics_rows(documents(spark, *bodies, f"{{{', '.join(entries)}}}"))
    ordered_rows = [(long_key, 4), (other_key, 2), ("a", 3), ("Total", 1)]
    expected += [
        (len(bodies), row_pos, *row) for row_pos, row in enumerate(ordered_rows)
    ]
    assert collect_sorted_tuples(result_df, "doc_id row_pos label samples") == expected


def test_detects_malformed_json_exceeding_parser_limits(spark):
    def build_json(inner, num_closing_brackets=1200):
        return '{"a": {"x": ' + "[" * 1200 + inner + "]" * num_closing_brackets + "}}"

    long_key = "k" * 60_000
    malformed = [
        build_json("1,"),
        build_json("{]"),
        build_json("1", 1199),
        build_json("1", 1201),
        build_json('"'),
    ]
    malformed += [
        build_json("1") + ", {}",
        f'{{"{long_key}\\x": {{}}}}',
        f'{{"{long_key}":: {{}}}}',
    ]
    result_df = validate_statistics(documents(spark, build_json("1"), *malformed))
    assert collect_sorted_tuples(result_df, "doc_id problem") == list(
        enumerate([None] + ["NOT_JSON"] * len(malformed))
    )


def test_reads_responses_exceeding_parser_limits(spark):
    oversized_field = f'"{"k" * 60_000}": {"[" * 1200}{"]" * 1200}'
    body = (
        f'{{"artifacts": [{{{oversized_field}, "id": 7}}], "runners": [{{"id": 8}}]}}'
    )
    listings = table(spark, "artifact_listings", "http_status body", (200, body))
    polls = table(spark, "runner_polls", "http_status body", (200, body))
    assert collect_sorted_tuples(read_artifacts(listings), "artifact_id") == [(7,)]
    assert collect_sorted_tuples(read_runners(polls), "runner_id") == [(8,)]


def test_duplicate_label_keeps_first_position_and_last_value(spark):
    body = """{"z": {"sampleCount": 1}, "Tot\\u0061l": {"sampleCount": 9007199254740993},
               "a": {"sampleCount": 1.5, "pct1ResTime": 0.1}, "z": {"pct1ResTime": "7"}}"""
    assert collect_sorted_tuples(
        statistics_rows(documents(spark, body)), "row_pos label samples p90_ms"
    ) == [
        (0, "z", None, None),
        (1, "a", None, 0.1),
        (2, "Total", 9007199254740993, None),
    ]


def test_derives_ids_from_file_paths(spark, tmp_path):
    paths = ["2025/03/7_12.csv", "8.csv", "9/statistics.json", "result.jtl"]
    write_files(tmp_path, {path: path for path in paths})
    result_df = read_deliveries(spark, str(tmp_path))
    assert dict(collect_sorted_tuples(result_df, "content run_id")) == dict(
        zip(paths, [7, 8, 9, None])
    )
    file_ids = dict(collect_sorted_tuples(result_df, "content file_id"))
    assert file_ids[paths[0]] == 12 and len(set(file_ids.values())) == 4


def test_reads_multiline_json_and_raises_on_missing_file(spark, tmp_path):
    write_files(tmp_path, {"4/statistics.json": '{\n"a": {\n"sampleCount": 2}\n}'})
    result_df = statistics_rows(read_statistics(spark, str(tmp_path)))
    assert collect_sorted_tuples(result_df, "run_id label samples") == [(4, "a", 2)]
    with pytest.raises(FileNotFoundError, match="5/statistics.json"):
        read_statistics(spark, [str(tmp_path / "5/statistics.json")])


def test_list_objects_matches_literal_prefix(spark, tmp_path):
    root = tmp_path / "my bücket"
    write_files(
        root, {"a/1 %20.csv": "é", "a/b/2.csv": "x", "ab.csv": "x", "a/_SUCCESS": "x"}
    )
    os.utime(root / "ab.csv", (0, at().timestamp()))
    assert collect_sorted_tuples(
        list_objects(spark, f"{root}/", "a/"), "object_key size_bytes"
    ) == [
        ("a/1 %20.csv", 2),
        ("a/b/2.csv", 1),
    ]
    assert collect_sorted_tuples(list_objects(spark, str(root), "ab")) == [
        ("ab.csv", 1, at())
    ]
    assert list_objects(spark, str(root), "a*").isEmpty()


def test_list_objects_includes_empty_files_and_scans_only_prefix(spark, tmp_path):
    write_files(
        tmp_path,
        {"in/empty.csv": "", "in/_x.csv": "x", "in/.draft": "x", "o/a/b/c": "x"},
    )
    with recorded_plans() as plans_by_level:
        result_df = list_objects(spark, str(tmp_path), "i")
    assert len(plans_by_level) == 2
    assert collect_sorted_tuples(result_df, "object_key size_bytes") == [
        ("in/_x.csv", 1),
        ("in/empty.csv", 0),
    ]
    for prefix in ("in/../", "in//", "in/empty.csv/", "nowhere/"):
        assert list_objects(spark, str(tmp_path), prefix).isEmpty()


def test_splits_large_archive_member_into_numbered_chunks(spark):
    payload = bytes(range(256)) * 70_000
    archive = ("zip", 200, zipped(("large", payload), ("empty", "")))
    archives = table(
        spark, "report_archives", "archive_path http_status content", archive
    )
    empty_member, *chunks = collect_sorted_tuples(
        unpack_archives(archives), "member chunk_no size_bytes sha256 content"
    )
    assert empty_member == ("empty", 0, 0, sha256().hexdigest(), b"")
    metadata = (len(payload), sha256(payload).hexdigest())
    assert [chunk[1:4] for chunk in chunks] == [
        (chunk_no, *metadata) for chunk_no in range(5)
    ]
    assert b"".join(chunk[4] for chunk in chunks) == payload


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_reads_archives_without_extension_and_detects_corruption(spark, tmp_path):
    valid_zip = zipped(("kept", "old"), ("other", "page"), ("kept", "new"))
    archives = [
        valid_zip,
        valid_zip.replace(b"page", b"pagE"),
        zipped(("other", "page")),
    ]
    write_files(
        tmp_path, {f"artifacts/{n}/zip": content for n, content in enumerate(archives)}
    )
    result_df = unpack_archives(read_archives(spark, str(tmp_path)), "kept")
    assert collect_sorted_tuples(result_df, "archive_path member content error") == [
        ("artifacts/0/zip", "kept", b"new", None),
        ("artifacts/1/zip", None, None, "BAD_ARCHIVE"),
        ("artifacts/2/zip", None, None, "EMPTY"),
    ]


def test_unpack_archives_handles_single_byte_corruption(spark):
    valid_zip = zipped(("a", "first"), ("b", "second"))
    corrupt_zips = [
        valid_zip[:offset] + bytes([value]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for value in (0, 1, 8, 12, 14, 255)
    ]
    rows = [(str(n), 200, content) for n, content in enumerate(corrupt_zips)]
    result_df = unpack_archives(
        table(spark, "report_archives", "archive_path http_status content", *rows)
    )
    assert result_df.select("archive_path").distinct().count() == len(corrupt_zips)
