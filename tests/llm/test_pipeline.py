import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from cifrario import runtime
from cifrario.llm.queries import END_ID, TOKENIZER
from cifrario.llm.vocabularies import read_vocabulary
from cifrario.runtime import stage
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DUPLICATE_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_EDGE_CASE_IDS = {
    "quality_classifier": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
    "line_dedup": EDGE_CASE_TEXTS.keys() - {5},
    "near_dedup": EDGE_CASE_TEXTS.keys() - {5},
    "decontamination": EDGE_CASE_TEXTS.keys() - {4, 5},
    "packing": EDGE_CASE_TEXTS.keys(),
}


def write_inputs(spark, input_dir, labels, benchmark_items):
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    return write_inputs(
        spark, tmp_path_factory.mktemp("inputs"), [], [(1, DUPLICATE_TEXT)]
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, monkeypatch):
    # Clean texts, deliberately corrupted texts, then one example of each type of duplicate.
    texts = [f"{generate_text(n, 90)}\n{generate_text(500 + n, 60)}" for n in range(60)]
    texts += [generate_text(n, 150).upper().replace(" ", "!! ") for n in range(60, 80)]
    texts += [texts[0], f"{generate_text(81, 90)}\n{generate_text(501, 60)}"]
    texts += [
        f"bade {texts[2]} kilo",
        f"{generate_text(83, 99)} {edited(generate_text(900, 40), 0.05, 0)}",
    ]
    labels = [(n, int(n < 60)) for n in range(0, 80, 2)]
    input_dir = write_inputs(spark, tmp_path, labels, [(1, generate_text(900, 40))])
    docs = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{input_dir}/documents.parquet")

    expected = dict(enumerate(texts))
    for (name, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [80], [82], [83]]
    ):
        docs = stage(run_stage(spark, docs, input_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if name == "line_dedup":
            expected[81] = generate_text(81, 90)
        assert collect_sorted(docs) == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]

    # Run end to end on the code path used when the filter results are too large to broadcast.
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    pieces = collect_sorted(corpus_pipeline.run(spark, input_dir), "doc_id", "ids")
    tokenizer = Tokenizer.from_str(read_vocabulary(TOKENIZER))
    assert [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in pieces] == [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID])
        for doc_id, text in expected.items()
    ]


def test_drops_lightly_edited_duplicate_and_keeps_quoting_document(spark, tmp_path):
    lines = [generate_text(n, 25) for n in range(30)]
    # A synthetic near-duplicate with three edited lines.
    edited_lines = [
        f"{line} again" if n % 10 == 0 else line for n, line in enumerate(lines)
    ]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (
            lines,
            edited_lines,
            [*lines[:5], generate_text(99, 300)],
            edited_lines[1:],
        )
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    # The last document differs from the one stored under the same doc_id in the input directory.
    docs = documents(spark, [*texts[:3], generate_text(98, 50)])
    for name, expected_ids in ("line_dedup", [0, 1, 2, 3]), ("near_dedup", [0, 2, 3]):
        docs = stage(STAGES[name](spark, docs, str(tmp_path)))
        assert [doc_id for doc_id, _ in collect_sorted(docs)] == expected_ids


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, unlabelled, overlapped, name, empty
):
    def check(name, empty):
        docs = make_edge_case_documents(spark).withColumn(
            "n_chars", lit(None).cast("long")
        )
        result = stage(
            STAGES[name](spark, stage(docs.filter(lit(not empty))), unlabelled)
        )
        if name == "packing":
            result = result.filter("piece = 0")
        else:
            assert result.dtypes == docs.dtypes
            assert set(collect_sorted(result, *CONFLICTING_COLUMNS)) <= {
                tuple(CONFLICTING_COLUMNS)
            }
        actual_ids = [doc_id for (doc_id,) in collect_sorted(result, "doc_id")]
        assert sorted(actual_ids, key=str) == sorted(
            [] if empty else EXPECTED_EDGE_CASE_IDS[name], key=str
        )

    overlapped(check)
