"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

Each distinct text is indexed by every coordinate-value pair (token) in its signature. Two texts are
candidates if they collide in at least T of K posting lists. As in DivideSkip (Li, Lu and Lu, 2008),
only a text's K - T + 1 shortest lists, its prefix, are merged. Its long lists are skipped, and
collisions in them are counted by probing the signature. Each edge is verified on full shingle sets.

No posting list is expanded into all its pairs. Each member is first compared with the list's pivot,
which connects a near-duplicate group in linear time. Only members outside the pivot's component are
then compared with the rest, in tiles of bounded size, so lists and candidates need no cap.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadgate.llm.frames import (
    digest,
    salted_join_counts,
    quoted,
    read_table,
    checkpoint_and_cleanup,
)
from loadgate.llm.shingles import COORDINATE_BITS, minhash_sketch, shingle_set
from loadgate.operators.components import connected_components
from loadgate.operators.joins import is_broadcastable

_TILE_KEYS = ["token", "row_chunk", "column_chunk"]
_PARTNERS_SCHEMA = pa.schema(
    dict.fromkeys([*_TILE_KEYS, "node", "component"], pa.int64())
    | {"partners": pa.list_(pa.int64())}
)
_PARTNERS_DDL = "token long, row_chunk long, column_chunk long, node long, component long, partners array<long>"


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and search options for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity between sets of `shingle_words`-word shingles.
        coordinates: MinHash signature length, at most 256.
        miss_rate: Probability that a pair exactly at the threshold collides too rarely to be verified.
        tile_rows: Approximate number of posting list members on each side of one task's comparison.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6
    tile_rows: int = 1024

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1,
            sum(miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)),
        )


def _sketch_distinct_texts(texts: DataFrame, options: SimilarityOptions) -> DataFrame:
    """Return one `node` per distinct text, with its sketch, `n_rows` and smallest id (`first_id`)."""
    sketch = minhash_sketch("text", options.shingle_words, options.coordinates)
    return checkpoint_and_cleanup(
        texts.select("digest", "doc_id", sketch.alias("sketch"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("n_rows"),
            first("sketch").alias("sketch"),
        )
        .select("digest", "first_id", "n_rows", "sketch.*")
        .withColumn("node", monotonically_increasing_id())
    )


def _build_prefixes(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Build a `prefix` of the rarest shared tokens for each node that shares enough to have a match."""
    postings = nodes.select("node", explode("signature").alias("token"))
    token_counts = checkpoint_and_cleanup(
        postings.groupBy("token").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    return checkpoint_and_cleanup(
        salted_join_counts(postings, token_counts, ["token"], ["node"])
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("n_rows", "token"))).alias("shared"),
            F.sum("n_rows").alias("centrality"),
        )
        .where(size("shared") >= min_collisions)
        .select(
            "node",
            "centrality",
            F.slice("shared.token", 1, size("shared") - min_collisions + 1).alias(
                "prefix"
            ),
        )
    )


def _build_candidates(
    texts: DataFrame, nodes: DataFrame, options: SimilarityOptions
) -> DataFrame:
    """Return the nodes that have a prefix, recomputing full shingle sets for those nodes only."""
    prefixed_nodes = checkpoint_and_cleanup(
        _build_prefixes(nodes, options.min_collisions).join(nodes, "node")
    )
    candidate_hashes = prefixed_nodes.select(xxhash64("digest").alias("wanted"))
    if is_broadcastable(candidate_hashes):
        texts = texts.join(
            broadcast(candidate_hashes), expr("xxhash64(digest) = wanted"), "left_semi"
        )
    candidates = prefixed_nodes.join(
        texts.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )
    shingles = shingle_set("text", options.shingle_words).alias("shingles")
    return checkpoint_and_cleanup(
        candidates.select("node", "centrality", "prefix", "signature", shingles)
    )


def _prefix_lists(candidates: DataFrame) -> DataFrame:
    """Return (`token`, `node`, `pivot`) prefix postings, excluding each list's pivot from its members.

    The pivot is the member with the most collisions overall, so it is likely the original document.
    """
    postings = candidates.select("node", "centrality", explode("prefix").alias("token"))
    pivots = postings.groupBy("token").agg(
        F.max(struct("centrality", "node"))["node"].alias("pivot"),
        count("*").alias("n_rows"),
    )
    joined = salted_join_counts(
        postings,
        checkpoint_and_cleanup(pivots.where("n_rows > 1")),
        ["token"],
        ["node"],
    )
    return checkpoint_and_cleanup(
        joined.where("node != pivot").select("token", "node", "pivot")
    )


def _find_pivot_edges(
    posting_lists: DataFrame, candidates: DataFrame, options: SimilarityOptions
) -> DataFrame:
    pairs = checkpoint_and_cleanup(posting_lists.select("node", "pivot").distinct())
    pivots = checkpoint_and_cleanup(
        pairs.groupBy("pivot")
        .agg(count("*").alias("n_rows"))
        .join(
            candidates.selectExpr("node AS pivot", "(signature, shingles) AS other"),
            "pivot",
        )
    )
    collisions = size(array_intersect("signature", "other.signature"))
    overlap = size(array_intersect("shingles", "other.shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other.shingles")
    return (
        salted_join_counts(pairs.join(candidates, "node"), pivots, ["pivot"], ["node"])
        .where(collisions >= options.min_collisions)
        .where(
            overlap * (100 + options.min_percent) >= total_size * options.min_percent
        )
        .select("node", "pivot")
    )


def _assign_tiles(
    posting_lists: DataFrame, components: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign posting list members to tiles covering every pair with a node outside the pivot's component.

    Members outside that component go in the list's first chunks, followed by the other members. A
    tile pairs an outside chunk with itself or a later chunk. Lists with no outside members get no tiles.
    """

    def with_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        lookup = components.select(
            col("node").alias(node_col), col("component").alias(output_col)
        )
        return df.join(lookup, node_col, "left").withColumn(
            output_col, coalesce(output_col, node_col)
        )

    pivots = posting_lists.groupBy("pivot").agg(count("*").alias("n_rows"))
    pivots = checkpoint_and_cleanup(with_component(pivots, "pivot", "home"))
    joined = salted_join_counts(
        with_component(posting_lists, "node", "component"), pivots, ["pivot"], ["node"]
    )
    members = checkpoint_and_cleanup(
        joined.selectExpr("token", "node", "component", "component != home outside")
    )
    unresolved_lists = checkpoint_and_cleanup(
        members.groupBy("token")
        .agg(
            count("*").alias("n_rows"),
            ceil(count_if("outside") / tile_rows).alias("n_outer"),
            ceil(count_if(~col("outside")) / tile_rows).alias("n_inner"),
            (F.min("component") != F.max("component")).alias("is_open"),
        )
        .where("is_open")
    )
    chunk_sql = (
        "if(outside, pmod(hash(node), n_outer), n_outer + pmod(hash(node), n_inner))"
    )
    other_chunks_sql = "explode(sequence(0, n_outer + if(outside, n_inner, 0) - 1))"
    return (
        salted_join_counts(members, unresolved_lists, ["token"], ["node"])
        .selectExpr("*", f"{chunk_sql} AS chunk", f"{other_chunks_sql} AS other")
        .select(
            "token",
            least("chunk", "other").alias("row_chunk"),
            greatest("chunk", "other").alias("column_chunk"),
            "chunk",
            "node",
            "component",
        )
    )


def _count_collisions(tile: pa.Table, min_collisions: int) -> pa.Table:
    """Return the tile members that belong to a candidate pair, listing each pair once in `partners`."""
    token, row_chunk, column_chunk = (tile[name][0].as_py() for name in _TILE_KEYS)
    nodes, components, chunks = (
        tile[name].to_numpy() for name in ("node", "component", "chunk")
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    columns = np.flatnonzero(chunks == column_chunk)
    partners = [[]] * len(tile)
    is_paired = np.zeros(len(tile), bool)
    for row in np.flatnonzero(chunks == row_chunk):
        other_indices = columns[components[columns] != components[row]]
        if row_chunk == column_chunk:
            other_indices = other_indices[other_indices > row]
        # Skip pairs that collide on an earlier prefix token; that token's posting list covers them.
        prefix = tile["prefix"][row].values.to_numpy()
        earlier_coords = prefix[: np.argmax(prefix == token)] % (1 << COORDINATE_BITS)
        collisions = signatures[other_indices] == signatures[row]
        matches = other_indices[
            (collisions.sum(axis=1) >= min_collisions)
            & ~collisions[:, earlier_coords].any(axis=1)
        ]
        if len(matches):
            partners[row], is_paired[row], is_paired[matches] = (
                nodes[matches],
                True,
                True,
            )
    paired = tile.append_column("partners", pa.array(partners, pa.list_(pa.int64())))
    return (
        paired.select(_PARTNERS_SCHEMA.names).filter(is_paired).cast(_PARTNERS_SCHEMA)
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Verify a tile's candidates on full shingle sets, using union-find to skip connected pairs."""
    nodes = tile["node"].to_pylist()
    shingle_sets = dict(
        zip(nodes, (shingles.values.to_numpy() for shingles in tile["shingles"]))
    )
    parents = dict(zip(nodes, tile["component"].to_pylist()))

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    edges = []
    for node, partners in zip(nodes, tile["partners"]):
        for partner in partners.values.to_numpy().tolist():
            small, large = sorted((shingle_sets[node], shingle_sets[partner]), key=len)
            if 100 * len(small) < min_percent * len(large) or find_root(
                node
            ) == find_root(partner):
                continue
            overlap = np.count_nonzero(
                large.take(large.searchsorted(small), mode="clip") == small
            )
            if overlap * (100 + min_percent) >= (len(small) + len(large)) * min_percent:
                parents[find_root(node)] = find_root(partner)
                edges.append((node, partner))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "partner"]
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, options: SimilarityOptions
) -> DataFrame:
    min_collisions = options.min_collisions
    min_percent = options.min_percent
    return (
        tiles.join(candidates.select("node", "prefix", "signature"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _count_collisions(tile, min_collisions), _PARTNERS_DDL
        )
        .join(candidates.select("node", "shingles"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, min_percent),
            "node long, partner long",
        )
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, options: SimilarityOptions
) -> DataFrame:
    candidates = _build_candidates(texts, nodes, options)
    posting_lists = _prefix_lists(candidates)
    pivot_components = checkpoint_and_cleanup(
        connected_components(_find_pivot_edges(posting_lists, candidates, options))
    )
    tiles = _assign_tiles(posting_lists, pivot_components, options.tile_rows)
    tile_edges = checkpoint_and_cleanup(_find_tile_edges(tiles, candidates, options))
    return (
        pivot_components
        if tile_edges.isEmpty()
        else connected_components(pivot_components.union(tile_edges))
    )


def near_duplicate_groups(
    docs: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return each row's `n_shingles`, `component_id` (the smallest id in its group) and `kept` flag.

    A row is `kept` if its id equals `component_id`. Null and blank texts never match, and duplicate
    rows get the same result. Null ids are ignored when labeling a component, and are `kept` only if
    it has no other id. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", "text", digest(col("text")).alias("digest"))
    nodes = _sketch_distinct_texts(texts, options)
    node_components = checkpoint_and_cleanup(
        nodes.drop("signature")
        .join(_find_components(texts, nodes, options), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_labels = node_components.groupBy("component").agg(
        F.min("first_id").alias("name"), count("*").alias("n_rows")
    )
    distinct_texts = node_components.withColumnRenamed("n_rows", "copies")
    labeled_texts = salted_join_counts(
        distinct_texts,
        checkpoint_and_cleanup(component_labels),
        ["component"],
        ["node"],
    ).select("digest", "n_shingles", "name", col("copies").alias("n_rows"))
    component_id = when(col("n_shingles") > 0, col("name")).otherwise(col("doc_id"))
    return salted_join_counts(
        texts.drop("text"),
        checkpoint_and_cleanup(labeled_texts),
        ["digest"],
        ["doc_id"],
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return the full rows that `near_duplicate_groups` keeps, deduplicated by id and text."""
    key_columns = ["doc_id", "digest"]
    retained_keys = (
        near_duplicate_groups(docs, options)
        .where("kept")
        .select(struct(*key_columns).alias("key"))
    )
    keyed_docs = docs.select(
        struct("doc_id", digest(col("text")).alias("digest")).alias("key"),
        struct(*map(quoted, docs.columns)).alias("document"),
    )
    deduped = keyed_docs.groupBy("key").agg(first("document").alias("document"))
    return deduped.join(retained_keys.distinct(), "key").select("document.*")


def near_duplicate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles."""
    options = SimilarityOptions(shingle_words=3, min_percent=85)
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, options).drop("digest")
