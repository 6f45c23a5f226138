"""Text helpers for labels and failure messages."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate, trim

# The look-behind and possessive quantifiers keep matching linear on long words.
_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def first_line(text: Column | str) -> Column:
    return regexp_extract(text, r"^[^\r\n]*+", 0)


def mask_numbers(text: Column | str, mask: str) -> Column:
    """Replace every ASCII alphanumeric token that contains a digit, such as an ID, with `mask`."""
    return regexp_replace(text, _WORD_WITH_DIGIT, mask)


def normalize_label(label: Column | str) -> Column:
    """Trim spaces from a label and lowercase its ASCII letters."""
    return translate(trim(label), ascii_uppercase, ascii_lowercase)
