import pytest
from pyspark.sql.functions import col, when

from cifrario.llm.versions import compare_versions, with_next_document
from tests.builders import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, make_edge_case_documents


@pytest.mark.parametrize("count", [0, 1, 300])
def test_next_document_follows_id_order_and_wraps_around(spark, count):
    rows = [(n**3 - 50, f"text {n}") for n in range(count)]
    paired_df = with_next_document(make_df(spark, "doc_id long, text string", rows))
    expected = [
        (doc_id, rows[(n + 1) % count][1]) for n, (doc_id, _) in enumerate(rows)
    ]
    assert collect_sorted(paired_df, "doc_id", "next_text") == expected


def test_compares_edge_case_rows_with_edited_version_and_next_document(spark):
    edited_text = when(col("doc_id") != 6, col("text"))
    result = compare_versions(
        with_next_document(make_edge_case_documents(spark)).withColumn(
            "edited", edited_text
        )
    )
    assert collect_sorted(result, "doc_id", "n_chars", "near_edited", "near_next") == [
        (doc_id, len(text or ""), doc_id != 6, doc_id in (1, 2, 4))
        for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    ]
