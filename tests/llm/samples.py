"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row count size score group part task key hash chars lines line source_id removed_lines words"
    " kmers ranked steps node digest kept component_id lower_id label turn found shard length ids"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, edit_rate: float, seed: int) -> str:
    """Return `text` with each word replaced by a random token with probability `edit_rate`."""
    rng = random.Random(seed)
    words = text.split(" ")
    return " ".join(
        f"x{rng.getrandbits(30)}" if rng.random() < edit_rate else w for w in words
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of `texts` with sequential ids starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


DUPLICATE_TEXT = generate_text(1, 80)
LONG_TEXT = "\n".join(generate_text(1000 + line, 50) for line in range(3000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, DUPLICATE_TEXT),
    (4, DUPLICATE_TEXT),
    (5, DUPLICATE_TEXT),
    (6, "a first version"),
    (6, "the version that sorts last"),
    (None, generate_text(2, 30)),
    (-7, "¿Ñandú? 日本語 😀\x00"),
    (8, "x" * 100_000),
    (2**62, LONG_TEXT),
]
# EDGE_CASE_ROWS after dropping null ids and deduplicating by id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` plus a column for each of `CONFLICTING_COLUMNS`."""
    df = make_df(spark, "doc_id long, text string", EDGE_CASE_ROWS)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
