"""Detect personal data (PII) using only column expressions, in one scan with no shuffle.

For each PII type, a regex finds candidate spans, a validator checks them, and context words raise
or lower their score. Unbounded quantifiers are possessive or apply to a single character class, so
very long runs cause neither quadratic backtracking nor a stack overflow.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from loadgate.functions.arrays import array_sum, bind, running_totals
from loadgate.llm.frames import read_table

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CUE_WEIGHT = 0.3
# Context words that suggest a number is a false positive.
_NEGATIVE_CUES = (
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "order",
    "tracking",
    "invoice",
)
_SPANS_TYPE = (
    "array<struct<start:int,kind_no:int,end:int,kind:string,score:double,base:boolean>>"
)


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_values(digits: Column) -> Column:
    return split(digits, "").cast("array<int>")


def _is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    checksum = array_sum(
        transform(_digit_values(reverse(_digits(match))), weight_digit)
    )
    return when(length(_digits(match)).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_iban(match: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def _is_routing_number(match: Column) -> Column:
    """Validate the check digit of a US bank routing number, using weights 3, 7, 1."""
    weights = lit([3, 7, 1])
    return (
        array_sum(transform(_digit_values(match), lambda d, i: d * weights[i % 3])) % 10
        == 0
    )


def _is_ip_address(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one `kind` of PII.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidate spans.
        needs: Cheap prefilter regex that must match any text that `pattern` matches.
        confirm: Validates a candidate. Invalid ones are dropped without trying a shorter match.
        score: Score of a validated span with no context words.
        cues: Context words that raise the score.
        base: Whether validated spans are reported regardless of score.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    base: bool = False


_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        confirm=lambda match: lit(True),
        score=0.8,
        cues=("email", "mail", "contact", "courriel", "correo"),
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        confirm=_is_ip_address,
        score=0.6,
        cues=("ip", "address", "host", "server", "client"),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        confirm=_is_card_number,
        score=0.7,
        cues=(
            "card",
            "credit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        confirm=lambda match: length(_digits(match)).between(9, 15),
        score=0.6,
        cues=_PHONE_CUES,
        base=True,
    ),
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        confirm=_is_iban,
        score=0.8,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        needs="[0-9]",
        confirm=_is_routing_number,
        score=0.3,
        cues=("routing", "aba", "bank"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        score=0.4,
        cues=("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        needs="[0-9]",
        confirm=lambda match: _digits(match).rlike("^[2-9]..[2-9]"),
        score=0.4,
        cues=_PHONE_CUES,
    ),
)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ",
        substring(before, -_CONTEXT_BEFORE, _CONTEXT_BEFORE),
        after.substr(1, _CONTEXT_AFTER),
    )

    def has_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iu)(?<!\pL)(?:{'|'.join(words)})(?!\pL)").cast("int")

    score = recognizer.score + _CUE_WEIGHT * (
        has_any(recognizer.cues) - has_any(_NEGATIVE_CUES)
    )
    return F.round(least(score, lit(1.0)), 2)


def _match_context(matches: Column, gaps: Column, i: Column) -> tuple[Column, Column]:
    """Return enough text before and after match `i` to fill its context window.

    Built from adjacent gaps and matches, because a substring of the full text scans from the start.
    """

    def tail(text: Column) -> Column:
        return substring(text, -_CONTEXT_BEFORE, _CONTEXT_BEFORE)

    def head(text: Column) -> Column:
        return text.substr(1, _CONTEXT_AFTER)

    def prepend(context: Column, offset: Column) -> Column:
        should_extend = (offset <= i) & (length(context) < _CONTEXT_BEFORE)
        extended = concat(tail(gaps[i - offset]), tail(matches[i - offset]), context)
        return when(should_extend, extended).otherwise(context)

    def append(context: Column, offset: Column) -> Column:
        should_extend = (i + offset < size(matches)) & (
            length(context) < _CONTEXT_AFTER
        )
        extended = concat(
            context, head(matches[i + offset]), head(gaps[i + offset + 1])
        )
        return when(should_extend, extended).otherwise(context)

    # Matches are non-empty, so the window length bounds the number of matches it can contain.
    return (
        aggregate(sequence(lit(1), lit(_CONTEXT_BEFORE)), tail(gaps[i]), prepend),
        aggregate(sequence(lit(1), lit(_CONTEXT_AFTER)), head(gaps[i + 1]), append),
    )


def _confirmed_spans(
    text: Column, recognizer_index: int, recognizer: Recognizer
) -> Column:
    """Return one recognizer's validated spans, deriving offsets from match and gap lengths."""

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            fields = struct(
                end - length(matches[i]),
                lit(recognizer_index),
                end,
                lit(recognizer.kind),
                _score(recognizer, *_match_context(matches, gaps, i)),
                lit(recognizer.base),
            )
            return when(recognizer.confirm(matches[i]), fields)

        end_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        candidates = transform(running_totals(end_deltas), build_span)
        return F.filter(candidates, lambda span: span.isNotNull()).cast(_SPANS_TYPE)

    def locate_matches(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern, -1)
        parts = struct(matches.alias("matches"), gaps.alias("gaps"))
        return when(size(matches) > 0, bind(parts, build_spans))

    return bind(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def find_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans in the full text, sorted by `start` and then by recognizer order.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans of different kinds
    may overlap. Context words are matched in the 40 characters before a span and the 20 after it.
    """
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(passed: Column) -> Column:
        spans_by_kind = [
            when(
                passed[prefilters.index(recognizer.needs)],
                _confirmed_spans(text, i, recognizer),
            )
            for i, recognizer in enumerate(recognizers)
        ]
        return flatten(F.filter(array(*spans_by_kind), lambda spans: spans.isNotNull()))

    detected = bind(array(*map(text.rlike, prefilters)), run_recognizers)
    return sort_array(
        F.filter(detected, lambda span: span["base"] | (span["score"] >= min_score))
    )


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace `spans` with the result of `find_pii_spans` on each row's `text`.

    Null or empty text has no spans. Rows are processed independently, and other columns are kept.
    """
    return docs.withColumn("spans", find_pii_spans(col("text"), min_score))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and checksum, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(r.kind).alias(f"n_{r.kind}") for r in RECOGNIZERS if r.base),
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
