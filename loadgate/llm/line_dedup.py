"""Remove lines that are similar to an earlier line, using an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008) and uses column expressions only. Words are sorted by
ascending frequency, and two similar lines must share a prefix token. Candidate pairs go through the
length and positional filters and the bitmap filter of Sandes et al. (2020), and are then verified
on their full word sets. No filter produces false negatives.

A line needs only one earlier match, so candidates are joined in batches of increasing size and
matched lines are not probed again. This avoids generating all pairs in a large group of similar lines.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadgate.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    broadcast_or_salted_join,
    quoted,
    read_table,
    setting,
    checkpoint_and_cleanup,
    total,
)
from loadgate.operators.joins import estimated_bytes, is_broadcastable

_SUBQUERIES_IN_LAMBDAS_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)
_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_OTHER_WHITESPACE = "\t\x0b\x0c\r"
_MAX_ID = 2**63 - 1
_DOC_KEY_COLUMNS = ["doc_order", "doc_key"]
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]
# A token packs a word's frequency level into the top byte and its hash into the remaining bytes.
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 2
# A posting list may be long from 2 ** 7 occurrences. From 2 ** 14 it is hot and only joined in batches.
_LONG_DOUBLINGS, _HOT_DOUBLINGS = 7, 14
# For every this many words in a line, its prefix length and required prefix overlap grow by one.
_WORDS_PER_EXTRA_MATCH = 64
# Word counts use about one hash bucket per document. Tasks receive one byte per bucket, 16 MB at most.
_LEAST_BUCKETS, _MOST_BUCKETS = 1 << 10, 1 << 24
_BYTES_PER_TASK = 128 << 20
_BATCH_GROWTH_FACTOR = 16
_VALUES_PER_POSTING = 9
# Posting lists are prefiltered in this many parts, so only one part's shuffle is on disk at a time.
_PREFILTER_PARTS = 5


def _doc_keys() -> list[Column]:
    order = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [order.alias("doc_order"), xxhash64("doc_id", "text").alias("doc_key")]


def _word_set(line: Column) -> Column:
    """Return a line's distinct word hashes. Splitting on a single character is by far the fastest."""
    has_other_whitespace = reduce(or_, map(line.contains, _OTHER_WHITESPACE))
    normalized = when(
        has_other_whitespace, regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    )
    hashes = transform(
        split(normalized.otherwise(line), " "), lambda word: xxhash64(word)
    )
    return array_except(hashes, array(xxhash64(lit(""))))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's `words`, corpus position (`place`) and 128-bit hash."""
    lines = (
        docs.select(*_doc_keys(), split("text", "\n").alias("lines"))
        .select("doc_order", "doc_key", posexplode("lines").alias("line_no", "line"))
        .select(
            monotonically_increasing_id().alias("line_id"),
            struct("doc_order", "doc_key", "line_no").alias("place"),
            xxhash64("line").alias("hash_a"),
            xxhash64(lit(1), "line").alias("hash_b"),
            _word_set(col("line")).alias("words"),
        )
    )
    return (
        checkpoint_and_cleanup(lines)
        .withColumn("size", F.size("words"))
        .where(col("size") > 0)
    )


def _with_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add `first`, the `place` and `line_id` of the earliest line with the same text."""
    occurrence = struct("place", "line_id")
    duplicates = checkpoint_and_cleanup(
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.min(occurrence).alias("first"), count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
        .drop("n_rows")
    )
    joined = broadcast_or_salted_join(
        lines, duplicates, _LINE_HASH_COLUMNS, 6 * duplicates.count(), ["line_id"]
    )
    return joined.withColumn("first", coalesce("first", occurrence))


def _frequency_levels(lines: DataFrame, n_buckets: int) -> DataFrame:
    """Return a single row holding a byte array of log-scaled word counts, one per hash bucket.

    Bucketing bounds the table size while still counting every word. Hash collisions overestimate
    frequencies, which adds candidates but never loses a match: any consistent token order is exact.
    """
    bucket = col("word").bitwiseAND(n_buckets - 1).alias("bucket")
    counts = lines.select(explode("words").alias("word")).groupBy(bucket).count()
    level = f"floor({_LEVELS_PER_DOUBLING} * log2(count))"
    shifted_levels = counts.selectExpr(
        "bucket div 8 id", f"shiftleft({level}, int(bucket % 8) * 8) x"
    )
    zero_fill = lines.sparkSession.range(n_buckets // 8).withColumn("x", lit(0))
    packed = shifted_levels.union(zero_fill).groupBy("id").agg(bit_or("x").alias("x"))

    def unpack(entry: Column) -> Column:
        return array(*(shiftright(entry["x"], 8 * i).bitwiseAND(127) for i in range(8)))

    sorted_entries = sort_array(collect_list(struct("id", "x")))
    return packed.agg(
        flatten(transform(sorted_entries, unpack)).cast("array<tinyint>").alias("all")
    )


def _min_match_size(min_percent: int) -> Column:
    return expr(f"(size * {min_percent}L + 99) div 100")


def _build_sketches(
    lines: DataFrame, levels: Column, min_percent: int, n_buckets: int
) -> DataFrame:
    """Flag exact duplicates as `is_repeat` and compute bitmaps and prefixes for first occurrences."""
    top_bytes = lit([level << _LEVEL_SHIFT for level in range(128)])

    def encode_token(word: Column) -> Column:
        # Spark sorts an array as primitives only if it knows that no element is null.
        top_byte = coalesce(top_bytes[levels[word.bitwiseAND(n_buckets - 1)]], lit(0))
        return top_byte.bitwiseOR(shiftrightunsigned(word, 8))

    def build_bitmap(n_bins: int) -> Column:
        """Hash words into 128 bins. Each word in the first `n_bins` flips one of 64 bits."""
        masks = ", ".join(
            f"shiftleft({int(bit < n_bins)}L, {bit})" for bit in range(128)
        )
        return expr(
            f"aggregate(words, 0L, (bits, word) -> bits ^ array({masks})[word & 127L])"
        )

    size = col("size")
    is_first = col("line_id") == col("first.line_id")
    prefix_length = (
        size - _min_match_size(min_percent) + 1 + floor(size / _WORDS_PER_EXTRA_MATCH)
    )
    prefix = F.slice(
        sort_array(transform("words", encode_token)), 1, prefix_length.cast("int")
    )
    sketch = {
        "bits": build_bitmap(128),
        "half_bits": when(size > 64, build_bitmap(64)),
        "prefix": prefix,
    }
    # As a column outside the lambda, the frequency lookup table would be copied for every line.
    with setting(lines.sparkSession, _SUBQUERIES_IN_LAMBDAS_CONF, "true"):
        return checkpoint_and_cleanup(
            _with_first_occurrence(lines).select(
                "line_id",
                "size",
                *(when(is_first, value).alias(name) for name, value in sketch.items()),
                "place",
                (col("place") != col("first.place")).alias("is_repeat"),
            )
        )


def _build_postings(sketches: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode prefixes into postings, preserving column order so a self-join can reuse its shuffle."""
    entry = posexplode("prefix").alias("position", "token")
    return sketches.select(
        "line_id", "size", "bits", "half_bits", *extra_columns, entry
    )


def _meets_threshold_sql(overlap: str, min_percent: int) -> str:
    """Return SQL that checks whether `overlap` shared words make lines `a` and `b` similar."""
    return f"({overlap}) * {100 + min_percent}L >= (a.size + b.size) * {min_percent}L"


def _extra_matches_sql() -> str:
    return f"least(a.size, b.size) div {_WORDS_PER_EXTRA_MATCH}"


def _is_candidate_pair(min_percent: int) -> Column:
    """Build the filter on postings `a` and `b`. Similar lines pass it at their first shared tokens."""
    # Hamming distance is a lower bound on the number of differing words. Two long lines use 128 bits.
    bits_xor = "a.bits ^ b.bits"
    half_bits_xor = "a.half_bits ^ b.half_bits"
    hamming_distance = f"coalesce(bit_count({half_bits_xor}) + bit_count({bits_xor} ^ {half_bits_xor}), 0)"
    overlap_bounds = (
        f"shiftright(a.size + b.size - bit_count({bits_xor}), 1)",
        f"shiftright(a.size + b.size - {hamming_distance}, 1)",
        "least(a.size, b.size)",
        f"least(a.size - a.position, b.size - b.position) + {_extra_matches_sql()}",
    )
    filters = " AND ".join(
        _meets_threshold_sql(bound, min_percent) for bound in overlap_bounds
    )
    return expr(f"{filters} AND a.line_id != b.line_id")


def _columns_equal(name: str) -> Column:
    return col(f"a.{name}") == col(f"b.{name}")


def _reaches_level(token: str, log2_count: int) -> Column:
    return col(token) >= log2_count * _LEVELS_PER_DOUBLING << _LEVEL_SHIFT


def _split_posting_lists(postings: DataFrame, min_percent: int) -> DataFrame:
    """Split long posting lists by log2 of a pair's smaller set size, and hot lists into single rows.

    A posting is replicated to each size bucket that the length and positional filters allow. The
    sublist id is XORed into the low bytes of `token`, since Spark radix-sorts a single long key.
    """
    overlap = f"(size - position + size div {_WORDS_PER_EXTRA_MATCH})"
    max_match_size = expr(f"{overlap} * {100 + min_percent} div {min_percent} - size")
    min_size = _min_match_size(min_percent)
    max_size = least("size", greatest(max_match_size, min_size))
    size_buckets = sequence(
        *(octet_length(F.bin(bound)) for bound in (min_size, max_size))
    )
    sublists = (
        when(_reaches_level("token", _HOT_DOUBLINGS), array(F.hash("line_id")))
        .when(_reaches_level("token", _LONG_DOUBLINGS), size_buckets)
        .otherwise(lit([0]))
    )
    join_key = col("token").bitwiseXOR(col("sublist").bitwiseAND(0xFFFFFFFF))
    exploded = postings.withColumn("sublist", explode(sublists))
    return exploded.withColumn("token", join_key).drop("sublist")


def _join_on_line_id(
    lines: DataFrame, chosen: DataFrame, how: str = "semi"
) -> DataFrame:
    """Join `lines` to `chosen`, using the first column of `chosen` as the `line_id` join key."""
    chosen = chosen.withColumnRenamed(chosen.columns[0], "line_id")
    return lines.join(
        broadcast(chosen) if is_broadcastable(chosen) else chosen, "line_id", how
    )


def _find_candidate_lines(sketches: DataFrame, min_percent: int) -> DataFrame:
    """Return lines that may have a match, truncating each prefix after its last candidate token.

    A semi-join avoids materializing the pairs.
    """

    def get_max_positions(df: DataFrame) -> DataFrame:
        return df.groupBy("line_id").max("position").toDF("line_id", "position")

    postings = _build_postings(sketches)
    part_results = []
    join_condition = _columns_equal("token") & (
        _reaches_level("a.token", _HOT_DOUBLINGS) | _is_candidate_pair(min_percent)
    )
    for part in range(_PREFILTER_PARTS):
        posting_lists = _split_posting_lists(
            postings.where(col("token") % _PREFILTER_PARTS == part), min_percent
        )
        filtered = posting_lists.alias("a").join(
            posting_lists.alias("b").hint("merge"), join_condition, "semi"
        )
        part_results.append(checkpoint_and_cleanup(get_max_positions(filtered)))
    candidates = _join_on_line_id(
        sketches,
        checkpoint_and_cleanup(
            get_max_positions(reduce(DataFrame.union, part_results))
        ),
        "inner",
    )
    return checkpoint_and_cleanup(
        candidates.withColumn("prefix", F.slice("prefix", 1, col("position") + 1))
    )


def _find_matched_line_ids(
    lines: DataFrame,
    partners: DataFrame,
    word_sets: DataFrame,
    min_percent: int,
    is_last_batch: bool,
) -> DataFrame:
    """Return the ids of `lines` that are similar to an earlier line in `partners`.

    Early batches are small and are broadcast, so hot groups are matched in their existing
    partitions. The last batch is about as large as `lines`, so broadcasting it would not help.
    """
    values_per_line = col("size") + F.size("prefix") * _VALUES_PER_POSTING
    n_values = math.inf if is_last_batch else total(partners, values_per_line)
    partner_postings = broadcast_if_small(_build_postings(partners, "place"), n_values)
    join_condition = (
        _columns_equal("token")
        & _is_candidate_pair(min_percent)
        & (col("b.place") < col("a.place"))
    )
    pairs = checkpoint_and_cleanup(
        _build_postings(lines, "place")
        .alias("a")
        .join(partner_postings.alias("b"), join_condition)
        .selectExpr(
            "a.line_id AS later",
            "b.line_id AS earlier",
            f"{_extra_matches_sql()} AS spare",
        )
        .groupBy("later", "earlier", "spare")
        .count()
        .where(col("count") > col("spare"))
    )
    later_sets, earlier_sets = (
        _join_on_line_id(word_sets, pairs.select(side)) for side in ("later", "earlier")
    )
    return (
        pairs.join(later_sets.alias("a"), expr("later = a.line_id"))
        .join(
            broadcast_if_small(earlier_sets, n_values).alias("b"),
            expr("earlier = b.line_id"),
        )
        .where(
            _meets_threshold_sql("size(array_intersect(a.words, b.words))", min_percent)
        )
        .select("later")
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, lines: DataFrame, min_percent: int
) -> DataFrame:
    """Return the `place` of each candidate line that is similar to an earlier one."""
    word_sets = checkpoint_and_cleanup(
        _join_on_line_id(
            lines.select("line_id", "size", "words"), candidates.select("line_id")
        )
    )
    token_counts = (
        candidates.select(explode("prefix").alias("token")).groupBy("token").count()
    )
    last_batch = int(
        math.log(token_counts.agg(F.max("count")).first()[0] or 1, _BATCH_GROWTH_FACTOR)
    )
    uniform = (shiftrightunsigned(xxhash64("place"), 11) + 1) / 2.0**53
    assigned_batch = greatest(
        last_batch + ceil(log(float(_BATCH_GROWTH_FACTOR), uniform)), lit(0)
    )

    matched = candidates.sparkSession.range(0).toDF("line_id")
    for batch in range(last_batch + 1):
        unmatched = candidates.join(matched, "line_id", "left_anti")
        partners = candidates.where(assigned_batch == batch)
        batch_matches = _find_matched_line_ids(
            unmatched, partners, word_sets, min_percent, batch == last_batch
        )
        matched = matched.union(checkpoint_and_cleanup(batch_matches))
    return candidates.join(matched, "line_id", "semi").select("place")


def _removed_lines_by_document(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per document with duplicate lines, listing their line numbers in `removed`."""
    spark = docs.sparkSession
    # Keep partitions large, since each task emits nearly all buckets and writes to every posting list.
    n_tasks = max(
        estimated_bytes(docs) // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    lines = _explode_lines(docs).coalesce(min(n_tasks, 2**31 - 1))
    n_buckets = min(max(1 << docs.count().bit_length(), _LEAST_BUCKETS), _MOST_BUCKETS)
    with setting(spark, _FAST_MAP_BITS_CONF, "18"):
        levels = checkpoint_and_cleanup(_frequency_levels(lines, n_buckets)).scalar()
    sketches = _build_sketches(lines, levels, min_percent, n_buckets)
    return checkpoint_and_cleanup(
        _find_near_duplicate_lines(
            _find_candidate_lines(sketches, min_percent), lines, min_percent
        )
        .union(sketches.where("is_repeat").select("place"))
        .select("place.*")
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(collect_set("line_no").alias("removed"))
    )


def dedup_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return each `document` row with its deduplicated `text` and the indices of its `removed_lines`.

    A line is removed if the Jaccard similarity of its word set to that of any earlier line, removed
    or not, is at least `min_percent`. Lines are split on LF and indexed from 0. They are ordered by
    `doc_id` (nulls last), then by a hash of the text, then by index. Words are split on ASCII
    whitespace and compared case-sensitively using 64-bit hashes.

    Blank lines are kept, so null and empty texts are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Empty input produces empty output.
    """
    removals = _removed_lines_by_document(docs, min_percent)
    keyed_docs = docs.select(
        struct(*map(quoted, docs.columns)).alias("document"), *_doc_keys()
    )
    n_values = total(removals, F.size("removed") + 2)
    joined = broadcast_or_salted_join(
        keyed_docs, removals, _DOC_KEY_COLUMNS, n_values, _DOC_KEY_COLUMNS
    )

    lines = split("document.text", "\n")
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return joined.withColumn("lines", when(isnotnull("removed"), lines)).select(
        "document",
        coalesce(deduped_text, "document.text").alias("text"),
        sort_array(coalesce("removed", array())).alias("removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Apply `dedup_lines`, update `n_chars` and drop documents that deduplication left blank."""
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return (
        dedup_lines(docs, min_percent)
        .where((F.size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
        .select(
            *(
                updated_columns.get(name, col("document")[name]).alias(name)
                for name in docs.columns
            )
        )
    )


def dedup_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("document.doc_id", "text", "removed_lines")
