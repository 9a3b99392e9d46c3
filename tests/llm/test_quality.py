import numpy as np
import pyarrow as pa
import pytest

from cifrario.llm import attention
from cifrario.llm.corpus import in_fold
from cifrario.llm.quality import (
    PASSAGE_WORDS,
    fit_quality_model,
    extract_passage_features,
    quality_score,
)
from cifrario.llm.queries import quality_scores
from cifrario.sources.inputs import Inputs
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(seed, num_passages, corrupt_index):
    """Generate synthetic text, corrupting the passage at `corrupt_index` if there is one."""
    passages = [
        generate_text(100 * seed + n, PASSAGE_WORDS) for n in range(num_passages)
    ]
    return " ".join(
        p.replace(" ", "### ") if n == corrupt_index else p
        for n, p in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_noisy_text(n, 1 + n % 9, None if n % 2 else n % 5 % (1 + n % 9))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [(1, 1), (3, None), (None, 0), (999, 0)]
    return fit_quality_model(
        documents(spark, texts), make_df(spark, LABEL_SCHEMA, labels), steps=300
    )


def test_attention_detects_corrupted_passage_at_end_of_long_text(model):
    texts = pa.array(
        [generate_noisy_text(500, 40, 39), generate_noisy_text(500, 40, None)],
        pa.large_string(),
    )
    result = attention.forward(model, extract_passage_features(texts))
    assert result.attention[:40].argmax() == 39
    assert result.score[0] < 0.3 < result.score[1]


def test_scores_match_reference_forward_pass(spark, model):
    def reference_score(text):
        passages = extract_passage_features(
            pa.array([text], pa.large_string())
        ).instances
        embeddings = [
            np.tanh(passage @ model.encoder + model.encoder_bias)
            for passage in passages
        ]
        gated = [
            np.tanh(embedding @ model.content) / (1 + np.exp(-embedding @ model.gate))
            for embedding in embeddings
        ]
        pooled = np.average(embeddings, axis=0, weights=np.exp(gated @ model.attention))
        return 1 / (1 + np.exp(-pooled @ model.output - model.output_bias[0]))

    texts = [
        "",
        "one",
        *(generate_noisy_text(n, 1 + n % 7, n % 9) for n in range(700, 740)),
    ]
    scores = collect_sorted(
        documents(spark, texts).select("doc_id", quality_score(model))
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-7
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    bags = attention.Bags(rng.normal(size=(9, 4)), np.array([1, 5, 3]))
    weights = attention.Weights(
        *(rng.normal(0, 0.3, w.shape) for w in attention.init_weights(4))
    )

    def loss(name, delta):
        perturbed_weights = weights._replace(**{name: getattr(weights, name) + delta})
        return -np.log(
            np.abs(1 - labels - attention.forward(perturbed_weights, bags).score)
        ).mean()

    for name, gradient in (
        attention.compute_gradient(weights, bags, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (loss(name, step) - loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-4)


def test_scores_all_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scores = collect_sorted(docs.select("doc_id", quality_score(model)))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        score_by_id[1] == score_by_id[2] == score_by_id[3]
        and score_by_id[4] == score_by_id[5]
    )
    assert collect_sorted(docs.limit(0).select(quality_score(model))) == []


@pytest.mark.parametrize(
    "labels", [[], [(2**62, 0)]], ids=["no labels", "beyond the bound"]
)
def test_model_without_training_examples_returns_neutral_score(spark, labels):
    docs = make_edge_case_documents(spark)
    untrained_model = fit_quality_model(
        docs, make_df(spark, LABEL_SCHEMA, labels), max_passages=100
    )
    assert set(collect_sorted(docs.select(quality_score(untrained_model)))) == {(0.5,)}


def test_predicts_held_out_labels_without_leakage(spark, tables, tmp_path):
    inputs = Inputs(spark, tables)
    labels_df = inputs.table("labels")
    scores_df = quality_scores(spark, tables)
    held_out = collect_sorted(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out
                    if actual == label
                ]
            )
            >= 0.9
        )

    flipped_quality = labels_df["quality"].bitwiseXOR(in_fold(5, 0).cast("int"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    inputs.table("documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        scores_df
    )
