"""Tests for the toxicity classifier's accuracy on unseen texts. All toxic words are made up."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm.cues import SEGMENT_WORDS, CueMatrix
from barlake.llm.queries import read_corpus_table, toxicity_scores
from barlake.llm.ragged import RaggedArray
from barlake.llm.toxicity import (
    ToxicityModel,
    build_feature_rows,
    fit_toxicity,
    minimise_risk,
    risk_gradient,
    compute_score_totals,
    stored_totals,
    with_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, sample_data_dir

TOXIC_WORDS = ("zwabby", "zwabbed", "zwabbing", "qyvex", "Fjäcce")


def text_number(number: int) -> str:
    """Return a text seeded by ``number``, with a toxic word appended for multiples of 7."""
    return f"{random_text(number, 40)} {'' if number % 7 else TOXIC_WORDS[number % 5]}"


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(spark, [*map(text_number, range(2000)), *EDGE_CASE_TEXTS])
    positives_df = documents(
        spark, [(doc_id, None) for doc_id in [*range(0, 2000, 21), 0, None, -1]]
    )
    return fit_toxicity(
        with_conflicting_columns(docs, "cue", "n", "row"), positives_df, prior=1 / 7
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    unseen_df = documents(
        spark, [(doc_id, text_number(doc_id)) for doc_id in range(2000, 3000)]
    )
    actual = rows(with_toxicity(unseen_df, model), "doc_id", "predicted")
    assert actual == [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(2000, 3000)]


def test_heavily_duplicated_long_toxic_text_counts_once(spark):
    toxic_text = f"{random_text(5000, 450, 'abcdefghiklmnoprstu')} qyvex"
    copies = [
        (2000 + n, f"{toxic_text} {random_text(n, 2)}" if n % 2 else toxic_text)
        for n in range(950)
    ]
    duplicate_rows = [copies[16]] * 50
    docs = documents(
        spark, [*enumerate(map(text_number, range(2000))), *copies, *duplicate_rows]
    )
    positives_df = docs.where("doc_id % if(doc_id < 2000, 21, 3) = 0")
    model = fit_toxicity(docs, positives_df, prior=(286 + 1000) / 3000)

    unseen = [(doc_id, text_number(doc_id)) for doc_id in range(3000, 4000)]
    scored_df = with_toxicity(
        documents(spark, [*unseen, (4000, toxic_text.removesuffix("qyvex"))]), model
    )
    expected = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(3000, 4001)]
    assert rows(scored_df, "doc_id", "predicted") == expected
    assert set(model.cues.to_pylist()) & set(toxic_text.split()) == {"qyvex"}


def test_selects_all_predictive_features(spark):
    toxic_words = [f"{i:03x}zwab" for i in range(300)]
    toxic = [f"{random_text(i, 10)} {toxic_words[i % 300]}" for i in range(1800)]
    docs = make_corpus(
        spark, [*toxic, *(random_text(i, 10) for i in range(1800, 14_400))]
    )
    model = fit_toxicity(docs, docs.where("doc_id < 1800"), prior=1 / 8)

    assert set(toxic_words) <= set(model.cues.to_pylist())
    assert (
        rows(with_toxicity(make_corpus(spark, toxic_words), model), "predicted")
        == [(1,)] * 300
    )


def test_rare_toxic_word_is_selected_despite_more_frequent_clean_features(spark):
    """The clean vocabulary yields over 120,000 features, each in more examples than the rare word."""
    clean_vocab = [f"{i:04x}aaaaaa" for i in range(18_000)]
    shuffled = [
        " ".join(random.Random(seed).sample(clean_vocab, 18_000)) for seed in range(21)
    ]
    toxic = [f"{random_text(5000 + i, 40)} vrexxo" for i in range(6)]
    toxic += [f"{text} qyvex" for text in shuffled[:7]]
    docs = make_corpus(
        spark, [*toxic, *shuffled[7:], *(random_text(i, 40) for i in range(77))]
    )
    model = fit_toxicity(docs, docs.where("doc_id < 13"), prior=1 / 8)

    scored_df = with_toxicity(
        make_corpus(spark, ["vrexxo", " ".join(clean_vocab)]), model
    )
    assert rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_feature_selection_uses_all_examples_regardless_of_sample_size(spark, model):
    docs = make_corpus(spark, [*map(text_number, range(2000)), *EDGE_CASE_TEXTS])
    sampled_model = fit_toxicity(
        docs, docs.where("doc_id % 21 = 0"), prior=1 / 7, max_positives=5
    )
    assert sampled_model.cues.to_pylist() == model.cues.to_pylist()


def test_handles_edge_case_inputs(spark, model):
    toxic = [
        (None, "ZWABBERS!"),
        (1, "qyvex"),
        (1, "qyvex"),
        (2, f"{random_text(1, 400_000)} qyvex"),
    ]
    clean = [(3, text) for text in [*EDGE_CASE_TEXTS, random_text(1, 400_000)]]
    scored_df = with_toxicity(
        with_conflicting_columns(documents(spark, toxic + clean), "score", "cue"), model
    )

    expected = [(doc_id, 1, "mine") for doc_id, _ in toxic] + [(3, 0, "mine")] * len(
        clean
    )
    assert rows(scored_df, "doc_id", "predicted", "cue") == expected
    assert all(0 <= score <= 1 for (score,) in rows(scored_df, "score"))
    assert with_toxicity(make_corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("texts", "n_confirmed"), [([], 0), (EDGE_CASE_TEXTS, 0), (EDGE_CASE_TEXTS, 2)]
)
def test_flags_nothing_without_usable_training_data(spark, texts, n_confirmed):
    docs = make_corpus(spark, texts)
    model = fit_toxicity(docs, docs.where(F.col("doc_id") < n_confirmed), prior=0.2)
    assert (
        rows(with_toxicity(make_corpus(spark, ["any text", None]), model), "predicted")
        == [(0,)] * 2
    )


def test_overfitting_does_not_drive_clean_class_risk_negative():
    """Each positive has a unique feature, so an unbounded risk estimate would fall to -0.4."""

    def compute_totals(parameters: np.ndarray) -> np.ndarray:
        return np.array(
            [
                compute_score_totals(matrix, parameters)
                for matrix in (positives, unlabelled)
            ]
        )

    def make_unique_feature_matrix(sizes: list[int]) -> CueMatrix:
        features = RaggedArray.of_sizes(np.arange(sum(sizes)), sizes)
        return CueMatrix(
            features, np.ones(sum(sizes), np.uint8), np.arange(len(sizes) + 1)
        )

    positives = make_unique_feature_matrix([1] * 50)
    unlabelled = make_unique_feature_matrix([0] * 500)
    totals = compute_totals(
        np.append(*minimise_risk(compute_totals, prior=0.4, n_cues=50))
    )
    positive_mean, unlabelled_mean = totals[:, 1] / totals[:, 0]
    assert unlabelled_mean - 0.4 * positive_mean > -0.02


def test_scores_risk_and_gradient_match_dense_reference(spark):
    def build_dense_matrix(text: str) -> np.ndarray:
        words = alphanumeric_words(text.lower())
        segments = []
        for start in range(0, max(len(words), 1), SEGMENT_WORDS):
            segment_words = words[start : start + SEGMENT_WORDS]
            counts = Counter(
                segment_words
                + [
                    f"{w[:n]}*"
                    for w in segment_words
                    for n in range(3, min(len(w), 10))
                ]
            )
            segments.append(
                [
                    1 + np.log(counts[feature]) if counts[feature] else 0
                    for feature in features
                ]
            )
        return (
            np.add(segments[:-1], segments[1:])
            if len(segments) > 1
            else np.array(segments)
        )

    def predict(parameters: np.ndarray) -> np.ndarray:
        margins = [
            (passages @ parameters[:-1]).max() + parameters[-1] for passages in matrices
        ]
        return 1 / (1 + np.exp(-np.array(margins)))

    def objective(parameters: np.ndarray, prior: float) -> float:
        p = predict(parameters)[:10].mean()
        u = predict(parameters).mean()
        w = parameters[:-1]
        risk = prior * (1 - p) + u - prior * p if u >= prior * p else prior * p - u
        return risk + prior / 10 * (0.03 * w + 0.02 * w**2).sum()

    texts = [random_text(n, 900 if n < 10 else n % 7 * n, "aBc") for n in range(60)] + [
        "",
        "x",
    ]
    features = ["aaa*", "abca", "abca*", "bb", "cabcab*", "never"]
    matrices = list(map(build_dense_matrix, texts))
    theta = np.array([0.3, 0.5, 0.1, 0.2, 0.9, 0.4, -4])
    docs = make_corpus(spark, texts).select("doc_id", "text")
    totals = stored_totals(
        build_feature_rows(docs.where("doc_id < 10"), docs, pa.array(features)), theta
    )

    model = ToxicityModel(pa.array(features), theta[:-1], theta[-1])
    assert model.scores(pa.array(texts)) == pytest.approx(predict(theta))
    expected_totals = [[10, predict(theta)[:10].sum()], [62, predict(theta).sum()]]
    assert totals[:, :2] == pytest.approx(np.array(expected_totals))
    assert 0.1 < predict(theta).mean() / predict(theta)[:10].mean() < 0.9
    for prior in (0.1, 0.9):
        central_diffs = [
            objective(theta + h, prior) - objective(theta - h, prior)
            for h in np.eye(7) / 1e6
        ]
        assert risk_gradient(totals, theta, prior) == pytest.approx(
            np.array(central_diffs) * 5e5, abs=1e-7
        )


def test_weak_features_accumulate_only_when_close_together():
    model = ToxicityModel(pa.array(["qyvex", "zwab"]), np.array([3.0, 3.0]), -5.0)
    distant_text = f"qyvex {random_text(1, 600)} zwab {random_text(2, 600)} " * 20
    nearby_texts = [
        f"{random_text(3, n)} qyvex {random_text(4, 200)} zwab"
        for n in range(0, 700, 50)
    ]
    assert (
        list(model.scores(pa.array([distant_text, *nearby_texts])) > 0.5)
        == [False] + [True] * 14
    )


def test_job_is_accurate_on_held_out_labels_and_does_not_flag_long_clean_texts(
    spark, tmp_path
):
    data_dir = sample_data_dir("sf0.1")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    clean_df = docs.join(labels, "doc_id").where(
        "toxic = 0 AND crc32(string(doc_id)) % 5 = 0"
    )
    clean_rows = rows(clean_df, "doc_id", "text")
    unused_ids = (
        n for n in range(-1, -999, -1) if zlib.crc32(str(n).encode()) % 5 == 0
    )
    parts_by_id = {
        next(unused_ids): dict(clean_rows[start : start + 50])
        for start in range(0, 700, 50)
    }
    concatenated_df = documents(
        spark, [(n, " ".join(parts.values())) for n, parts in parts_by_id.items()]
    )
    docs.unionByName(concatenated_df).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    scored_df = toxicity_scores(spark, str(tmp_path)).where("held_out")
    labelled_df = scored_df.join(labels, "doc_id")
    doc_ids, toxic, predicted = np.array(
        rows(labelled_df, "doc_id", "toxic", "predicted")
    ).T
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in doc_ids)
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.9

    flags = dict(rows(scored_df, "doc_id", "predicted"))
    long_clean_flags = [
        flags[n] for n, parts in parts_by_id.items() if not any(map(flags.get, parts))
    ]
    assert len(long_clean_flags) >= 10 and not any(long_clean_flags)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_corpus(spark, map(text_number, range(700)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 = 0) AS toxic")
    labels.where("crc32(string(doc_id)) % 5 = 0").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert set(rows(toxicity_scores(spark, str(tmp_path)), "score")) == {(0.0,)}
