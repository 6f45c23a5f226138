"""Parse JSON that exceeds the default limits of Spark's parser.

The string and number length limits are configurable. The key length limit is not, and deep nesting
would overflow the stack, so JSON that exceeds either of those is rewritten before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from loadgate.functions.arrays import bind, running_totals

# Rewritten JSON is split into tiers of this many nesting levels. Readers only use the first tier.
_TIER_LEVELS = 64
# The parser accepts keys of up to 50,000 UTF-16 code units, and one character can take two.
_KEY_CHARS = 25_000
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2 * _TIER_LEVELS),
}
# Matches a string with an optional trailing colon, text without quotes or brackets, or a bracket.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[^"\[\]{}]++|.'


def parse_as(text: Column, data_type: str) -> Column:
    """Parse standard JSON as an array or map, or return null. Trailing content is ignored."""
    return from_json(text, data_type, _OPTIONS)


def may_exceed_limits(text: Column) -> Column:
    open_bracket_count = regexp_count(text, lit(r"[\[{]"))
    return (octet_length(text) > _KEY_CHARS) | (open_bracket_count >= 2 * _TIER_LEVELS)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _extract_long_key(token: Column) -> Column:
    """Return the decoded token if it is a key that may exceed the length limit, otherwise null."""
    array_json = concat(lit("["), left(token, length(token) - 1), lit("]"))
    long_keys = F.filter(
        parse_as(array_json, "array<string>"), lambda key: length(key) > _KEY_CHARS
    )
    is_key = token.startswith('"') & token.endswith(":")
    return when(is_key & (octet_length(token) > _KEY_CHARS), get(long_keys, 0))


def _key_placeholder(key: Column, marker: Column) -> Column:
    return concat(marker, sha2(key, 256))


def rewrite_within_limits(elements: Column, marker: Column) -> Column:
    """Rewrite comma-separated array `elements` to fit the parser limits without changing validity.

    An array or object that starts a new tier is emptied, and its content is appended as an extra
    element so the parser still validates it. A long key is replaced by `marker` plus its hash.
    """

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def replace_long_key(token: Column) -> Column:
        placeholder = _key_placeholder(_extract_long_key(token), marker)
        return coalesce(concat(lit('"'), placeholder, lit('":')), token)

    def split_into_tiers(tokens: Column) -> Column:
        def assign_tiers(depth_after: Column, index: Column) -> Column:
            token = tokens[index]
            delta = depth_delta(token)
            depth = greatest(depth_after, depth_after - delta, lit(1))
            tier = floor(depth / _TIER_LEVELS)

            def make_fragment(target_tier: Column, text: Column) -> Column:
                return struct(
                    target_tier.alias("tier"), index.alias("place"), text.alias("text")
                )

            moved_fragment = make_fragment(
                tier, concat_ws("", when(delta > 0, ","), token)
            )
            is_boundary = (delta != 0) & (depth % _TIER_LEVELS == 0)
            fragment_pair = array(make_fragment(tier - 1, token), moved_fragment)
            return when(is_boundary, fragment_pair).otherwise(
                array(make_fragment(tier, token))
            )

        depths = running_totals(transform(tokens, depth_delta))
        return array_join(
            sort_array(flatten(transform(depths, assign_tiers)))["text"], ""
        )

    return bind(transform(_tokenize(elements), replace_long_key), split_into_tiers)


def key_placeholder_map(elements: Column, marker: Column) -> Column:
    """Map each placeholder generated by `rewrite_within_limits` to the original long key."""

    def build_map(keys: Column) -> Column:
        return map_from_arrays(
            transform(keys, lambda key: _key_placeholder(key, marker)), keys
        )

    keys = F.filter(
        transform(_tokenize(elements), _extract_long_key), lambda key: key.isNotNull()
    )
    return bind(array_distinct(keys), build_map)
