import random

import pytest

from cifrario import filesystem
from cifrario.llm import growing_corpus
from cifrario.llm.extension import repeated_stretches
from cifrario.llm.growing_corpus import IncrementalCorpus
from tests.builders import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, make_edge_case_documents, generate_text
from tests.llm.test_substring_dedup import brute_force, found


def make_batch(spark, texts: dict):
    return make_df(spark, "doc_id int, text string", texts.items())


def test_batches_added_by_different_sessions_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = {}
    indexed_batches = []
    fragments = ["".join(rng.choices("añb", k=rng.randint(4, 30))) for _ in range(60)]
    for batch_number in range(3):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 2 + batch_number)
        random_texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(30)
        ]
        new_texts = dict(
            enumerate(
                [*random_texts, generate_text(batch_number, 900), "ab" * 20],
                start=100 * batch_number,
            )
        )
        corpus = IncrementalCorpus(session, f"{tmp_path}/it's a corpus", min_length=24)
        assert corpus.add(
            make_batch(session, new_texts | dict.fromkeys(texts, "not new"))
        ) == len(new_texts)
        texts |= new_texts
        indexed_batches.append(
            [batch.number for batch in corpus.batches if batch.entries]
        )
    assert indexed_batches == [[0], [1], [1, 2]]
    assert found(corpus.deduplicated()) == brute_force(texts, 24)
    with pytest.raises(ValueError, match="24 bytes"):
        IncrementalCorpus(spark, f"{tmp_path}/it's a corpus")


def test_new_batch_reprocesses_only_overlapping_documents(spark, tmp_path, monkeypatch):
    corpus = IncrementalCorpus(spark, str(tmp_path))
    compared_ids = []
    assert (
        corpus.add(make_edge_case_documents(spark).limit(0)) == 0
        and corpus.deduplicated().isEmpty()
    )
    corpus.add(make_edge_case_documents(spark))

    def spy_repeated_stretches(matched_df, *args):
        compared_ids.extend(collect_sorted(matched_df, "doc_id"))
        return repeated_stretches(matched_df, *args)

    monkeypatch.setattr(growing_corpus, "repeated_stretches", spy_repeated_stretches)
    new_texts = {
        20: f"<{EDGE_CASE_TEXTS[2**62][9000:9500]}>",
        21: generate_text(7, 200),
    }
    assert [corpus.add(make_batch(spark, new_texts)) for _ in range(2)] == [2, 0]
    assert compared_ids == [(20,), (2**62,)]
    assert found(corpus.deduplicated()) == brute_force(EDGE_CASE_TEXTS | new_texts, 400)


def test_interrupted_batch_leaves_corpus_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(filesystem, "touch", raise_interrupted)
    corpus = IncrementalCorpus(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        corpus.add(make_batch(spark, {1: "too short to be indexed"}))
    assert corpus.batches == IncrementalCorpus(spark, str(tmp_path)).batches == []
