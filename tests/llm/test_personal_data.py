"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import random
import re
from hashlib import sha256

from loadgate.llm.personal_data import find_personal_data, personal_data_query
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.frames import collect_dicts, read_table_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    digits = extract_digits(match)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = sorted(
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for _, _, span in matches]


def collect_detected_spans(spark, texts):
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "0 AS spans"
    )
    rows = sorted(
        collect_dicts(find_personal_data(docs_df)), key=lambda row: row["doc_id"]
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]], span["score"])
            for span in spans
        ]
        for row in rows
        for spans in [row["spans"]]
    ]


def test_base_spans_match_reference_regexes(spark, stored_dir, tmp_path):
    fragments = "a b.c @ . .. _ - + ( ) 1 25 256 0000000000007 4111 1111 +1 🧬 é 1.2 a@b.c".split()
    fragments += [" ", " ", "\n", "4111111111111111", "+49 30 1234567", "10.0.0.1"]
    sample = random.Random(0).choices
    texts = EDGE_CASE_TEXTS + ["".join(sample(fragments, k=30)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "4111111111111111@x.yz", "🧬 a@b.c 1.2.3.4; " * 700]
    texts += [row["text"] for row in read_table_rows(stored_dir, "documents")]
    rows = [*enumerate(texts), (20, texts[20]), (None, None, None, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result = collect_dicts(personal_data_query(spark, str(tmp_path)))
    assert len(result) == len(rows)
    for row in result:
        expected = find_reference_spans(texts[row["doc_id"] or 0])
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == expected
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        for kind in REFERENCE_DETECTORS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "routing no. 123456780": [("routing_number", "123456780", 0.6)],
        "routing no. 123456781": [],
        "it weighs 123456780 grams": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "(212) 555-0147 (Téléphone)": [("local_phone", "(212) 555-0147", 0.7)],
        "hotel 212-555-0147": [],
        "card 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 1.0)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
    }
    assert collect_detected_spans(spark, list(cases)) == list(cases.values())


def test_context_keyword_applies_to_every_number_in_window(spark):
    ssns = ["123-45-6789", "234-56-7890", "345-67-8901", "456-78-9012"]
    cases = {
        "Phone: 212-555-0147 or 212-555-0148": ["212-555-0147", "212-555-0148"],
        "routing 123456781, 123456780": ["123456780"],
        "SSN " + ", ".join(ssns): ssns[:3],
        ", ".join(ssns) + " (SSN)": ssns[2:],
        "order 123-45-6789, SSN 234-56-7890": [],
        "SSN 123-45-6789" + "🧬" * 25 + "234-56-7890": ssns[:2],
        "SSN 123-45-6789" + "🧬" * 26 + "234-56-7890": ssns[:1],
        "123-45-6789" + "🧬" * 5 + "234-56-7890 SSN": ssns[:2],
        "123-45-6789" + "🧬" * 6 + "234-56-7890 SSN": ssns[1:2],
    }
    actual = [
        [text for _, text, _ in spans]
        for spans in collect_detected_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    n = 200_000
    texts = [
        "1" * n,
        "1 " * n,
        "a" * n + "@",
        "a@b" + ".c" * n,
        "+1" + " " * n,
        "a@b.c " * 20_000,
    ]
    assert list(map(len, collect_detected_spans(spark, texts))) == [
        0,
        0,
        0,
        1,
        0,
        20_000,
    ]


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark, stored_dir):
    assert collect_detected_spans(spark, []) == []
    plan = (
        personal_data_query(spark, stored_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
