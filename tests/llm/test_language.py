from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cifrario.llm.corpus import in_fold
from cifrario.llm.language import fit_language_model, identify_language
from cifrario.llm.queries import document_languages
from cifrario.sources.inputs import Inputs
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Syllable sets for two synthetic languages. The second has Latin and Cyrillic variants.
NORTH = "sk or ten ah wy gh"
SOUTH = "ba de ki lo mu na"
SOUTH_CYRILLIC = "ба де ки ло му на"


@pytest.fixture(scope="module")
def model(spark):
    lang_specs = [("north", NORTH), ("south", SOUTH), ("south", SOUTH_CYRILLIC)] * 60
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for n, (lang, syllables) in enumerate(lang_specs)
    ]
    rows += [rows[0], (-1, None, "void"), (-2, "123", "void"), (-3, "zz", None)]
    rows += [(None, "q", "void")]
    return fit_language_model(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


def predict_languages(spark, model, texts):
    predictions = documents(spark, texts).select(
        "doc_id", identify_language(model).alias("found")
    )
    return [row[1:] for row in collect_sorted(predictions, "doc_id", "found.*")]


def test_fits_centroids_per_script_and_rejects_unknown_languages(spark, model):
    assert set(model.languages) == {"north", "south"}
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)
    texts = [
        generate_text(999, 60, s)
        for s in (NORTH, SOUTH, SOUTH_CYRILLIC, "αλ φα βη τα γα μμ")
    ]
    nearest, cosines, accepted = zip(*predict_languages(spark, model, texts))
    assert accepted == ("north", "south", "south", "und") and nearest[3] != "und"
    assert min(cosines[:3]) > 0.8 and cosines[3] < 0.2


def test_cosine_similarity_matches_reference_tf_idf_up_to_hash_collisions(spark):
    def count_ngrams(text):
        encoded = f" {text} ".encode()
        return Counter(
            encoded[i : i + n] for n in (2, 3, 4) for i in range(len(encoded) - n + 1)
        )

    lang_specs = [("north", NORTH), ("south", SOUTH)] * 30
    rows = [
        (n, generate_text(n, 200, syllables), lang)
        for n, (lang, syllables) in enumerate(lang_specs)
    ]
    texts = [
        f"{generate_text(n, 10 * n, NORTH)} {generate_text(-n, 210 - 10 * n, SOUTH)}"
        for n in (1, 4, 16, 20)
    ]
    doc_freq = Counter(ngram for _, text, _ in rows for ngram in count_ngrams(text))
    vocabulary = sorted(
        {*doc_freq, *(ngram for text in texts for ngram in count_ngrams(text))}
    )
    idf = 1 + np.log(
        (1 + len(rows)) / (1 + np.array([doc_freq[ngram] for ngram in vocabulary]))
    )

    def normalize(vector):
        return vector / np.linalg.norm(vector)

    def tf_idf(text):
        counts = count_ngrams(text)
        return normalize(
            idf
            * [
                1 + np.log(counts[ngram]) if ngram in counts else 0
                for ngram in vocabulary
            ]
        )

    vectors = [tf_idf(text) for _, text, _ in rows]
    centroids = {
        "north": normalize(sum(vectors[::2])),
        "south": normalize(sum(vectors[1::2])),
    }
    fitted_model = fit_language_model(
        make_df(spark, "doc_id long, text string, lang string", rows), 1
    )
    for text, (nearest, cosine, _) in zip(
        texts, predict_languages(spark, fitted_model, texts)
    ):
        expected = max(
            (tf_idf(text) @ centroid, lang) for lang, centroid in centroids.items()
        )
        assert (cosine, nearest) == (pytest.approx(expected[0], abs=0.03), expected[1])


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, model):
    text = f"{generate_text(1, 30, NORTH)} {generate_text(2, 3000, SOUTH)}"
    [single_prediction] = predict_languages(spark, model, [text])
    assert single_prediction[0] == "south"
    batch_predictions = predict_languages(
        spark, model, ["", text, "a", None, text, "?!", text, "zz"] * 3
    )
    assert batch_predictions.count(single_prediction) == 9


def test_prediction_handles_edge_cases(spark, model):
    docs = make_edge_case_documents(spark)
    predictions = collect_sorted(
        docs.select("doc_id", identify_language(model).alias("is")), "doc_id", "is.*"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0, "und") for n in (1, 2, 3)
    ]
    assert [
        row[0] == "und" for row in predict_languages(spark, model, ["12 😀", "º"])
    ] == [True, False]


def test_fit_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumn("lang", lit("only"))
    assert fit_language_model(docs).languages == ["only"]
    assert predict_languages(spark, fit_language_model(docs.limit(0)), ["text"]) == [
        ("und", 0, "und")
    ]


def test_held_out_documents_are_predicted_accurately_and_excluded_from_training(
    spark, tables, tmp_path
):
    docs = Inputs(spark, tables).table("documents")
    predictions = document_languages(spark, tables)
    held_out = collect_sorted(
        predictions.filter("held_out").join(docs, "doc_id"), "lang", "lang_pred"
    )
    assert np.mean([label == predicted for label, predicted in held_out]) >= 0.98

    docs.filter(~in_fold(3, 1)).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(document_languages(spark, str(tmp_path))) == collect_sorted(
        predictions.filter("NOT held_out")
    )
