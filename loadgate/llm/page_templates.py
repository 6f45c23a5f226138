"""Extract the main text of web pages by inferring a template for each layout of a host.

Based on ExAlg (Arasu and Garcia-Molina, 2003). A page is a sequence of tokens: containers, places
(text locations within a container) and texts. Tokens with the same occurrence count on each page
of a layout form an equivalence class. The frequent classes that are ordered and properly nested
make up the template. Its variable regions are slots, and the article is the slot with most text.

Classes are computed with a Spark aggregation that hashes each occurrence vector. Only a layout's
frequent containers, places and boilerplate texts are collected in one task, never article text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    mode,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadgate.llm.frames import (
    salted_join_counts,
    broadcast_or_salted_join,
    read_table,
    checkpoint_and_cleanup,
    total,
)
from loadgate.llm.html_outline import Block, Container, parse_outline, token
from loadgate.storage import materialize_parquet

_ROOT = 0
_NO_LAYOUT = 0
# Shorter repeated texts may be dates, names or labels, which vary within a layout.
_MIN_LANDMARK_CHARS = 80
# Minimum fraction of a class's pages on which its texts must appear in the same order.
_MIN_ORDERED_SHARE = 0.9
# A text that shares its place with other text is boilerplate only if it meets both thresholds.
_MIN_SHARE_AMONG_DATA = 0.9
_MIN_PAGES_AMONG_DATA = 6
# A container with this fraction of the text across same-kind siblings is not a list item.
_DOMINANT_SHARE = 0.8
# Same-kind siblings whose count is constant on this fraction of their pages are not a list.
_STABLE_SHARE = 0.95
_TOKENS_DDL = (
    "array<struct<token:long,parent:long,kind:long,path:long,"
    "tag:string,n:int,weight:long,room:long>>"
)
_PLACE, _TEXT = "#place", "#text"


def _decode_texts(values: pa.Array) -> Iterator[str]:
    return (
        (value.as_py() or b"").decode(errors="replace")
        for value in values.cast(pa.binary())
    )


def _page_tokens(page: str) -> dict:
    """Return a page's distinct tokens in order, plus a content hash for deduplication.

    `skeleton` is a hash of the paths that contain text, and `heading` is the title's container.
    A text's `room` is the total text weight of its container, or null inside an `<article>`.
    """
    containers, blocks = parse_outline(page)
    tokens = {c.token: c._asdict() | {"n": 1, "weight": 0} for c in containers}
    in_article, container_weights = set(), Counter()
    in_article.update(
        c.token for c in containers if c.tag == "article" or c.parent in in_article
    )
    for block in blocks:
        if block.container not in in_article:
            container_weights[block.container] += block.weight
    content_hash = 0
    for block in blocks:
        place, text_token = block.place, block.token
        content_hash = token(content_hash, str(text_token))
        for key, tag in ((place, _PLACE), (text_token, _TEXT)):
            defaults = dict(
                token=key, parent=block.container, kind=place, tag=tag, n=0, weight=0
            )
            entry = tokens.setdefault(
                key, defaults | {"path": tokens[block.container]["path"]}
            )
            entry["n"] += 1
            entry["weight"] += block.weight
        tokens[text_token]["room"] = container_weights.get(block.container)
    paths = sorted({tokens[block.container]["path"] for block in blocks})
    return {
        "page": content_hash,
        "skeleton": token(_ROOT, str(paths)),
        "heading": next(
            (b.container for b in blocks if b.tag == "h1" and b.weight), -1
        ),
        "tokens": list(tokens.values()),
    }


def _has_stable_support(supports: list[int]) -> bool:
    """Return whether the same-kind sibling count is nearly constant, implying distinct roles."""
    adjacent = pairwise([0, *sorted(supports)])
    return max(upper - lower for lower, upper in adjacent) >= _STABLE_SHARE * max(
        supports
    )


def _find_main_container(
    containers: Iterable[Container],
    weights: Mapping[int, int],
    supports: Mapping[int, int],
) -> int:
    """Return the article's container: the one with the most direct text, or an ancestor of it.

    Args:
        containers: Containers ordered with parents before children.
        weights: Character count directly inside each container, excluding links and boilerplate.
        supports: Number of pages that have each container. Empty if there is no template.
    """
    by_token = {}
    by_kind = defaultdict(list)
    article_of = {}
    in_main = {}
    for node in containers:
        by_token[node.token] = node
        by_kind[node.kind].append(node.token)
        article_of[node.token] = (
            node.token if node.tag == "article" else article_of.get(node.parent)
        )
        in_main[node.token] = node.tag in ("article", "main") or in_main.get(
            node.parent, False
        )

    def rank(key: int) -> tuple[bool, int]:
        is_common = not supports or 2 * supports[key] > supports[_ROOT]
        return is_common and in_main[key] and weights[key] > 0, weights[key]

    slot = max(by_token, key=rank)
    if article_of[slot]:
        return article_of[slot]

    subtree_weights = Counter(weights)
    for node in reversed(by_token.values()):
        subtree_weights[node.parent] += subtree_weights[node.token]
    while slot != _ROOT:
        siblings = by_kind[by_token[slot].kind]
        is_stable = slot in supports and _has_stable_support(
            [supports[key] for key in siblings]
        )
        is_dominant = subtree_weights[slot] >= _DOMINANT_SHARE * sum(
            subtree_weights[key] for key in siblings
        )
        if by_token[slot].tag != "section" and (is_stable or is_dominant):
            break
        slot = by_token[slot].parent
    return slot


def _nest_classes(tokens: list[dict]) -> list[dict]:
    """Return tokens reachable from the root via classes with one parent class, parents first."""
    by_class = defaultdict(list)
    children = defaultdict(list)
    class_of = {entry["token"]: entry["class"] for entry in tokens}
    for entry in sorted(tokens, key=lambda entry: entry["token"]):
        by_class[entry["class"]].append(entry)
        children[entry["parent"]].append(entry)
    nested = {
        class_id
        for class_id, members in by_class.items()
        if len({class_of.get(entry["parent"]) for entry in members} - {class_id}) == 1
    }
    reachable = [entry for entry in tokens if entry["token"] == _ROOT]
    for parent in reachable:
        reachable.extend(
            child for child in children[parent["token"]] if child["class"] in nested
        )
    return reachable


def _build_template(frequent_tokens: list[dict]) -> dict:
    tokens = {entry["token"]: entry for entry in _nest_classes(frequent_tokens)}
    containers = []
    boilerplate = []
    weights = Counter()
    for entry in tokens.values():
        if entry["tag"] == _PLACE:
            weights[entry["parent"]] += entry["weight"]
        elif entry["tag"] != _TEXT:
            containers.append(
                Container(entry["token"], entry["parent"], entry["kind"], entry["tag"])
            )
        elif entry["ordered"]:
            boilerplate.append(entry["token"])
            weights[entry["parent"]] -= entry["weight"]
    supports = {key: entry["n_rows"] for key, entry in tokens.items()}
    return {
        "slot": _find_main_container(containers, weights, supports),
        "fixed": boilerplate,
    }


def _is_link_list(block: Block) -> bool:
    return block.tag not in ("p", "h1", "h2", "h3", "h4") and 5 * block.weight < len(
        block.text
    )


def _extract_article_text(page: str, template: dict | None) -> str:
    containers, blocks = parse_outline(page)
    slot, boilerplate = (
        (template["slot"], set(template["fixed"])) if template else (None, set())
    )
    if boilerplate:
        blocks = [block for block in blocks if block.token not in boilerplate]
    if all(c.token != slot for c in containers):
        weights = Counter()
        for block in blocks:
            weights[block.container] += block.weight
        slot = _find_main_container(containers, weights, {})
    subtree = {slot}
    subtree.update(c.token for c in containers if c.parent in subtree)
    article = [
        block
        for block in blocks
        if block.container in subtree and not _is_link_list(block)
    ]
    if all(block.tag != "h1" for block in article):
        preceding = takewhile(lambda block: block.container not in subtree, blocks)
        article[:0] = [
            block for block in preceding if block.tag == "h1" and block.weight
        ][-1:]
    return " ".join(block.text for block in article)


def _host_hash() -> Column:
    hostname = regexp_extract(
        "url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return when(hostname != "", xxhash64(F.lower(hostname))).alias("host")


def _source_hash() -> Column:
    return xxhash64(_host_hash(), "html").alias("source")


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Apply `_page_tokens` to each row with a host, adding `source`, a hash of host and HTML."""
    id_fields = dict.fromkeys(("token", "parent", "kind", "path"), pa.int64())
    size_fields = {"n": pa.int32(), "weight": pa.int64(), "room": pa.int64()}
    hash_fields = dict.fromkeys(("page", "skeleton", "heading"), pa.int64())
    token_type = pa.struct(id_fields | {"tag": pa.string()} | size_fields)
    result_type = pa.struct(hash_fields | {"tokens": pa.list_(token_type)})

    @arrow_udf(f"page long, skeleton long, heading long, tokens {_TOKENS_DDL}")
    def tokenize(htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(_page_tokens, _decode_texts(htmls)), result_type, size=len(htmls)
        )

    with_host = pages.select(_host_hash(), _source_hash(), "html").where(
        isnotnull("host")
    )
    parsed = with_host.withColumn("parsed", tokenize("html")).select(
        "host", "source", "parsed.*"
    )
    return materialize_parquet(parsed.withColumn("page", xxhash64("host", "page")))


def _token_occurrences(distinct_pages: DataFrame, group_col: str) -> DataFrame:
    """Explode to one row per `group_col`, page and token, with its `position` in the page."""
    exploded = distinct_pages.select(
        group_col, "page", posexplode("tokens").alias("position", "entry")
    )
    return exploded.select(group_col, "page", "position", "entry.*")


def _with_page_shape(distinct_pages: DataFrame, min_pages: int) -> DataFrame:
    """Return each page with its `frame`, `shape` and `marks` (its place and text tokens).

    A container is static (`standing`) if most of its text repeats across the host. The longest such
    text is the page's `landmark`. `frame` pairs the heading with the landmark. `shape` hashes the
    host, frame, skeleton and static containers, so it distinguishes layouts with the same markup.
    """
    texts = _token_occurrences(distinct_pages, "host").where(col("room") > 0)
    counts = texts.groupBy("host", "token").agg(count("*").alias("n_rows"))
    frequent_texts = checkpoint_and_cleanup(counts.where(col("n_rows") >= min_pages))
    landmark = when(col("weight") >= _MIN_LANDMARK_CHARS, struct("weight", "token"))
    static_features = (
        salted_join_counts(texts, frequent_texts, ["host", "token"], ["page"])
        .groupBy("page", "parent", "room")
        .agg(F.sum("weight").alias("weight"), F.max(landmark).alias("landmark"))
        .where(2 * col("weight") > col("room"))
        .groupBy("page")
        .agg(
            bit_xor("parent").alias("standing"),
            F.max("landmark")["token"].alias("landmark"),
        )
    )
    marks = F.filter("tokens", lambda entry: entry["tag"].isin(_PLACE, _TEXT))
    frame = struct("heading", "landmark")
    return materialize_parquet(
        distinct_pages.withColumn("marks", marks)
        .join(static_features, "page", "left")
        .withColumns(
            {"frame": frame, "shape": xxhash64("host", frame, "skeleton", "standing")}
        )
        .select("host", "page", "frame", "shape", "marks")
    )


def _find_layout_cores(
    page_shapes: DataFrame, shape_counts: DataFrame, min_pages: int
) -> DataFrame:
    """Return one `layout` row per shape that has at least `min_pages` pages.

    `core` holds the marks common to all its pages, and `key` is the core mark that is rarest on the
    host. `paths` lists the paths with text, and `fullest` is the one with the most non-core text.
    """
    counts = checkpoint_and_cleanup(
        page_shapes.select("host", "shape", inline("marks"))
        .groupBy("host", "shape", "token", "path", "tag")
        .agg(count("*").alias("support"), F.sum("weight").alias("weight"))
        .where(col("support") >= min_pages)
    )
    host_counts = counts.groupBy("host", "token").agg(F.sum("support").alias("spread"))
    in_core = col("support") == col("n_rows")
    weight = when(col("tag") == _PLACE, col("weight")).when(in_core, -col("weight"))
    return materialize_parquet(
        salted_join_counts(counts, shape_counts, ["shape"], ["token"])
        .join(host_counts, ["host", "token"])
        .groupBy("host", "shape", "frame", "n_rows", "path")
        .agg(
            collect_list(when(in_core, col("token"))).alias("core"),
            F.min(when(in_core, struct("spread", "token"))).alias("key"),
            F.sum(weight).alias("weight"),
        )
        .groupBy("host", "shape", "frame", "n_rows")
        .agg(
            flatten(collect_list("core")),
            F.min("key")["token"],
            collect_list("path"),
            F.max(when(col("weight") > 0, struct("weight", "path")))["path"],
        )
        .toDF(
            "host", "layout", "layout_frame", "size", "core", "key", "paths", "fullest"
        )
    )


def _assign_layouts(distinct_pages: DataFrame, min_pages: int) -> DataFrame:
    """Assign a `layout` to each `page` that matches one, flagging fallback matches as `borrowed`.

    Optional sections and near-duplicates split a layout into several shapes. A page is therefore
    also eligible for another shape if it has that shape's core and heading, that shape contains the
    `fullest` path of the page's own shape, and that shape is at least as large or has the same
    landmark. The shape with the most eligible pages is chosen. An unmatched page falls back to a
    layout if it contains more than half of that layout's core.
    """
    page_shapes = _with_page_shape(distinct_pages, min_pages)
    shape_counts = checkpoint_and_cleanup(
        page_shapes.groupBy("shape", "frame").agg(count("*").alias("n_rows"))
    )
    cores = _find_layout_cores(page_shapes, shape_counts, min_pages)
    page_shapes = page_shapes.withColumn("marks", col("marks.token"))
    main_paths = cores.select(col("layout").alias("shape"), "fullest")
    shape_counts = shape_counts.drop("frame").join(main_paths, "shape", "left")
    pages_with_counts = salted_join_counts(
        page_shapes, shape_counts, ["shape"], ["page"]
    )
    core_coverage = size(array_intersect("core", "marks")) / size("core")

    def find_candidates(pages: DataFrame, index: DataFrame) -> DataFrame:
        page_keys = pages.select("host", "page", explode("marks").alias("key"))
        matches = salted_join_counts(page_keys, index, ["host", "key"], ["page"])
        pairs = matches.select("page", explode("layouts").alias("layout")).distinct()
        core_lookup = cores.drop("host", "key", "fullest").withColumnRenamed(
            "size", "n_rows"
        )
        pairs_with_cores = salted_join_counts(pairs, core_lookup, ["layout"], ["page"])
        return pairs_with_cores.withColumnRenamed("n_rows", "size").join(pages, "page")

    n_rows = F.sum("size").alias("n_rows")
    key_index = cores.groupBy("host", "key").agg(
        collect_list("layout").alias("layouts"), n_rows
    )
    is_eligible = (
        (col("layout_frame.heading") == col("frame.heading"))
        & (isnull("fullest") | array_contains("paths", col("fullest")))
        & ((col("size") >= col("n_rows")) | (col("layout_frame") == col("frame")))
    )
    eligible_pairs = checkpoint_and_cleanup(
        find_candidates(pages_with_counts, key_index)
        .where((core_coverage == 1) & is_eligible & (col("layout") != col("shape")))
        .select("page", "layout")
        .union(
            pages_with_counts.where(col("n_rows") >= min_pages).select("page", "shape")
        )
    )
    eligible_counts = eligible_pairs.groupBy("layout").agg(count("*").alias("n_rows"))
    assigned = materialize_parquet(
        salted_join_counts(eligible_pairs, eligible_counts, ["layout"], ["page"])
        .groupBy("page")
        .agg(F.max(struct("n_rows", "layout"))["layout"].alias("layout"))
    )

    largest_layout = array(F.max(struct("size", "layout"))["layout"]).alias("layouts")
    mark_index = (
        cores.withColumn("key", explode("core"))
        .groupBy("host", "key")
        .agg(largest_layout, n_rows)
    )
    # A shape's pages may be assigned elsewhere, so unmatched pages use their most common layout.
    layout_by_shape = (
        page_shapes.join(assigned, "page")
        .groupBy("shape")
        .agg(mode("layout", deterministic=True).alias("layout"))
    )
    best_matches = (
        find_candidates(page_shapes.join(assigned, "page", "anti"), mark_index)
        .where(2 * core_coverage > 1)
        .groupBy("page")
        .agg(F.max(struct(core_coverage, "size", "layout"))["layout"].alias("shape"))
        .join(layout_by_shape, "shape")
    )
    fallbacks = best_matches.select("page", "layout", lit(True))
    return materialize_parquet(
        assigned.withColumn("borrowed", lit(False)).union(fallbacks)
    )


def _template_tokens(occurrences: DataFrame, min_pages: int) -> DataFrame:
    """Return the containers, places and boilerplate on at least `min_pages` pages of a layout.

    `n_rows` is the token's support, and `class` is the hash of its occurrence vector.
    """
    tokens = checkpoint_and_cleanup(
        occurrences.groupBy("layout", "token", "parent", "kind", "tag")
        .agg(
            bit_xor(xxhash64("page", "n")).alias("class"),
            count("*").alias("n_rows"),
            F.sum("weight").alias("weight"),
        )
        .where(col("n_rows") >= min_pages)
    )
    structure = tokens.where(col("tag") != _TEXT)
    parents = structure.select("layout", col("token").alias("parent"), "n_rows")
    places = (
        tokens.where(col("tag") == _PLACE)
        .select("layout", "parent", "kind", col("class").alias("place_class"))
        .join(parents, ["layout", "parent"])
    )
    texts = tokens.where(col("tag") == _TEXT).withColumnRenamed("n_rows", "support")
    texts = salted_join_counts(texts, places, ["layout", "parent", "kind"], ["token"])

    matches_place_class = col("class") == col("place_class")
    is_common = col("support") >= _MIN_SHARE_AMONG_DATA * col("n_rows")
    is_boilerplate = matches_place_class | (
        is_common & (col("support") >= _MIN_PAGES_AMONG_DATA)
    )
    # Text that co-occurs with data is also data, e.g. a subheading found only on near-duplicates.
    data_classes = (
        texts.where(~is_boilerplate)
        .select("layout", "class", lit(True).alias("data"))
        .distinct()
    )
    boilerplate = (
        texts.where(is_boilerplate)
        .join(data_classes, ["layout", "class"], "left")
        .where(is_common | isnull("data"))
        .withColumn("n_rows", col("support"))
    )
    return materialize_parquet(structure.union(boilerplate.select(*structure.columns)))


def _ordered_classes(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Flag each class with texts as `ordered` if their order matches on nearly all its pages."""
    texts = tokens.where(col("tag") == _TEXT).select(
        "layout", "token", "class", "n_rows"
    )
    sequence = sort_array(collect_list(struct("position", "token")))["token"]
    return (
        salted_join_counts(occurrences, texts, ["layout", "token"], ["page"])
        .groupBy("layout", "class", "page")
        .agg(xxhash64(sequence).alias("order"))
        .groupBy("layout", "class", "order")
        .count()
        .groupBy("layout", "class")
        .agg((F.max("count") >= _MIN_ORDERED_SHARE * F.sum("count")).alias("ordered"))
    )


def _learn_templates(pages_with_layout: DataFrame, min_pages: int) -> DataFrame:
    """Infer the `template` of each `layout`.

    A template holds the article container's token (`slot`) and the boilerplate tokens (`fixed`).
    """
    result_type = pa.struct({"slot": pa.int64(), "fixed": pa.list_(pa.int64())})

    @arrow_udf("slot long, fixed array<long>")
    def build_templates(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [_build_template(tokens.as_py()) for tokens in layouts], result_type
        )

    occurrences = _token_occurrences(pages_with_layout, "layout")
    tokens = _template_tokens(occurrences, min_pages)
    flagged = tokens.join(
        _ordered_classes(occurrences, tokens), ["layout", "class"], "left"
    )
    per_layout = flagged.groupBy("layout").agg(
        collect_list(struct("*")).alias("tokens")
    )
    return per_layout.select("layout", build_templates("tokens").alias("template"))


def _with_layout(
    pages: DataFrame, tokenized: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Add `layout` to each row, using the host's most common layout with per-source overrides."""
    sources = tokenized.select("host", "source", "page").distinct()
    sources = materialize_parquet(
        sources.join(layouts, "page", "left").fillna({"layout": _NO_LAYOUT})
    )
    most_common = F.max(struct("count", "layout"))["layout"].alias("usual")
    counts = sources.groupBy("host", "layout").count()
    host_defaults = materialize_parquet(
        counts.groupBy("host").agg(most_common, F.sum("count").alias("n_rows"))
    )
    overrides = materialize_parquet(
        salted_join_counts(sources, host_defaults, ["host"], ["source"])
        .where(col("layout") != col("usual"))
        .select("source", "layout")
    )
    df = pages.select("page_id", "url", "html", _host_hash(), _source_hash())
    for lookup, join_key in (
        (host_defaults.drop("n_rows"), "host"),
        (overrides, "source"),
    ):
        df = broadcast_or_salted_join(
            df, lookup, [join_key], 2 * lookup.count(), ["page_id", "url"]
        )
    return df.withColumn("layout", coalesce("layout", "usual"))


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its length `n_chars` for each input row.

    The text is the article's blocks in page order, joined by single spaces. It is empty if there
    is no article, e.g. for a null or empty page. A template is inferred for each layout with at
    least `min_pages` distinct pages of one shape, regardless of host size. Pages with no host or no
    matching layout are extracted from their own outline. Duplicate pages count once towards a
    template, but each gets its text. Other columns are ignored, and empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        template_dicts = (template.as_py() for template in templates)
        return pa.array(
            map(_extract_article_text, _decode_texts(htmls), template_dicts),
            pa.string(),
            size=len(htmls),
        )

    tokenized = _tokenize_pages(pages)
    distinct_pages = checkpoint_and_cleanup(
        tokenized.drop("source").dropDuplicates(["page"])
    )
    layouts = _assign_layouts(distinct_pages, min_pages)
    training_pages = distinct_pages.join(layouts.where(~col("borrowed")), "page")
    templates = checkpoint_and_cleanup(_learn_templates(training_pages, min_pages))
    n_values = total(templates, size("template.fixed") + 2)
    pages_with_layout = _with_layout(pages, tokenized, layouts)
    return (
        broadcast_or_salted_join(
            pages_with_layout, templates, ["layout"], n_values, ["page_id", "url"]
        )
        .select("page_id", "url", extract("html", "template").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, data_dir, "pages"))
