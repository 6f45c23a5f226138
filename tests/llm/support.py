"""Synthetic documents and reference implementations of logic shared by several operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row document key digest size counts kept score line lines words levels doc removed node shard "
    "position row_no name target label statistics n_rows token host template _salt _cohort _vector "
    "a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generate synthetic text from a vocabulary with a long-tailed frequency distribution."""

    def __init__(self, seed=0, n_words=3000):
        self.random = random.Random(seed)
        syllables = "th er on an re he in ed nd ha at en es ou ti st".split()
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=1 + min(3, rank // 12)))
            for rank in range(n_words)
        ]
        self.weights = [1 / (rank + 10) for rank in range(n_words)]

    def words(self, n):
        return self.random.choices(self.vocabulary, self.weights, k=n)

    def line(self, n=12):
        return " ".join(self.words(n)).capitalize() + "."

    def text(self, n_lines=10):
        return "\n".join(self.line(self.random.randint(8, 20)) for _ in range(n_lines))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for _ in range(n_edits):
            words[self.random.randrange(len(words))] = (
                f"x{self.random.getrandbits(40):x}"
            )
        return " ".join(words)

    def junk(self, kind):
        words = self.words(self.random.randint(80, 200))
        return (
            " | ".join(words),
            " ".join(word + self.random.choice("#$%&*") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
        )[kind % 3]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "one two",
    "a b c   d\x1c\x85e",
    "Ünï çödé 🧬 日本語\x00 text",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "a a a a",
    "x y z x y z x y",
]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from texts or (doc_id, text[, lang, source]) tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, *metadata = row if isinstance(row, tuple) else (index, row)
        records.append(
            (doc_id, text, *(metadata or ("en", "web")), text and len(text) or 0)
        )
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(result_df, input_df):
    assert result_df.columns == input_df.columns
    assert {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMN_NAMES
    } == {"extra"}
