"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import SCHEMAS
from tests.support import make_df

SYLLABLES = "an be ci do en fa gi ho in ja ko lu mi no or pa qui re so tu".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "it id row key size score kept count root blob lot secrets spans grp payload weight block pass rank shard length "
    "label tokens ids step link call message problems content _lookup_key _block a.b"
).split()


def prose(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    suffixes = ["", ",", ".", ".\n"]
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices(suffixes, [30, 2, 3, 1])[0]
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "İß 李🔌 x\0y",
    "again " * 3000,
    prose("long", 40_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the full documents schema from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else None, text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, SCHEMAS["documents"], full_rows)


def make_edge_case_rows() -> list[tuple]:
    """Return one row per edge-case text, plus a duplicate row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "nobody wrote this text"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
