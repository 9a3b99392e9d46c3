"""How far each document is from an edited version of itself, by Order MinHash fingerprints.

The likeness to the next document stands beside it, to show what unrelated texts of the corpus get.
Built-in functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, length, lit, pmod, when

from cifrario.llm.corpus import select_unique_texts
from cifrario.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from cifrario.operators.ranges import lookup_range_id, sample_range_boundaries


def with_next_document(docs: DataFrame) -> DataFrame:
    """The doc_id, text and fingerprint of each document, with `next_text` and `next_fingerprint`.

    The next document has the next higher id; after the last comes the first. The ids are cut into
    ranges, each of which also gets the first document of the following one.

    A null text counts as empty, and a very long one in full. Rows without an id are left out, and
    rows that share an id are one document. An empty table gives no rows.
    """
    texts = select_unique_texts(docs)
    own = ["text", "fingerprint"]
    [lowest] = texts.agg(F.min("doc_id")).first()
    starts = [
        start for start in sample_range_boundaries(texts, "doc_id") if start != lowest
    ]
    home = lookup_range_id("doc_id", starts)
    is_first = col("doc_id").isin(lowest, *starts)
    visits = when(is_first, lit([False, True])).otherwise(lit([False]))
    host = pmod(home - col("guest").cast("int"), len(starts) + 1)
    in_turn = Window.partitionBy("range").orderBy("guest", "doc_id")
    return (
        with_fingerprint(texts)
        .withColumn("guest", explode(visits))
        .withColumn("range", host)
        .withColumns({f"next_{name}": lead(name).over(in_turn) for name in own})
        .filter("NOT guest")
        .drop("guest", "range")
    )


def compare_versions(paired: DataFrame) -> DataFrame:
    """Compare the rows of `with_next` with the versions in their column `edited`; null is empty.

    Returns doc_id, n_chars, `edited`, both fingerprints as text, and the original's likeness to the
    edited text (`near_edited`) and to the next document (`near_next`).
    """
    both = with_fingerprint(
        paired.withColumn("n_chars", length("text").cast("long")).drop(
            "text", "next_text"
        ),
        "edited",
        "edited_fingerprint",
    )
    return both.select(
        "doc_id",
        "n_chars",
        "edited",
        *(
            fingerprint_to_hex(name).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )
