"""Tests for the quality and toxicity classifiers: held-out accuracy, training and sampling."""

import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm import convolution, queries, toxicity
from daybook.llm.convolution import Batch, Network, loss_and_gradient
from daybook.llm.quality_model import (
    QualityModel,
    _compute_gradients,
    score_quality,
    train_quality_model,
)
from daybook.llm.samples import held_out, draw_stratified_sample, sigmoid
from daybook.llm.text import mix64
from daybook.llm.toxicity import score_toxicity, train_toxicity_model
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    assert_column_operator_contract,
    collect_by_id,
    make_documents,
    random_text,
)

# A made-up word stands in for an insult.
INSULT = "grobnax"

parametrize_queries = pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
    ids=["quality", "toxicity"],
)


def labels(spark, label_values):
    return create_local_df(
        spark,
        [(doc_id, label, label) for doc_id, label in enumerate(label_values)],
        TABLE_SCHEMAS["labels"],
    )


def assert_gradients_match(loss_fn, parameters, gradients):
    """Assert that the gradients match central finite differences of the loss for every parameter."""
    for index in np.ndindex(parameters.shape):
        losses, original_value = [], parameters[index]
        for delta in (1e-6, -1e-6, 0):
            parameters[index] = original_value + delta
            losses.append(loss_fn())
        assert np.asarray(gradients)[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-6
        )


def reference_features(text):
    """Return the hash bucket of each word, word bigram and character 3-gram and 4-gram, using Python integers."""
    multiplier, hashes = 0x9E3779B97F4A7C15, [
        xxhash.xxh3_64_intdigest(word.encode()) for word in text.split()
    ]
    hash_diffs = [
        (word_hash - next_hash) % 2**64
        for word_hash, next_hash in zip(hashes, [*hashes[1:], 1], strict=False)
    ]
    hashes += mix64(np.array(hash_diffs, np.uint64)).tolist()
    for word in text.split():
        for ngram in (
            f" {word} "[start : start + n]
            for n in (3, 4)
            for start in range(len(word) + 3 - n)
        ):
            value = (
                sum(
                    code_point * multiplier**power
                    for power, code_point in enumerate([*map(ord, reversed(ngram)), 1])
                )
                % 2**64
            )
            hashes.append(value ^ value >> 29)
    return [value * multiplier % 2**64 >> 45 for value in hashes]


def random_network(rng):
    return Network(
        *(
            rng.normal(size=layer.shape)
            for layer in vars(Network.silent(np.array([3, 3]))).values()
        )
    )


def reference_convolution(network, text):
    vectors = [
        np.concatenate([network.embeddings[row] for row in word]) for word in text
    ]
    feature_maps = [
        [
            sum(
                weights @ vector
                for weights, vector in zip(kernel, vectors[start:], strict=False)
            )
            for start in range(len(text))
        ]
        for kernel in network.filters
    ]
    return (
        network.output @ [max([0, *feature_map]) for feature_map in feature_maps]
        + network.output_bias
    )


@pytest.fixture(scope="module")
def quality_model(spark, data_dir):
    return queries.fit_quality_model(spark, data_dir)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    label_values = [int(n % 4 == 0) for n in range(400)]
    texts = [
        f"the {random_text(n, 20)} {INSULT * label} {random_text(-n, 20)}"
        for n, label in enumerate(label_values)
    ]
    return train_toxicity_model(
        make_documents(spark, texts), labels(spark, label_values)
    )


@parametrize_queries
def test_held_out_accuracy(spark, large_data_dir, query, label, threshold):
    predictions = query(spark, large_data_dir).toPandas()
    assert (
        len(predictions) == queries.read_documents(spark, large_data_dir).count()
        and predictions.score.between(0, 1).all()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.predicted == (predictions.score >= threshold)).all()
    test_set = predictions[predictions.held_out].merge(
        spark.read.parquet(f"{large_data_dir}/labels.parquet").toPandas()
    )
    is_correct = test_set.predicted == test_set[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(test_set[label]).mean().min() >= 0.88
    )
    assert is_correct[test_set.predicted == 1].mean() >= 0.94


def test_quality_scores_match_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(1)
    texts = ["a", "Déjà vu, vu, vu!  中文", random_text(1, 50)]
    model = QualityModel(
        *(rng.normal(size=shape) for shape in ((1 << 19, 3), (3, 2), 2))
    )
    exp_logits = [
        np.exp(
            model.embeddings[reference_features(text)].mean(axis=0) @ model.output
            + model.bias
        )
        for text in texts
    ]
    scores = collect_by_id(
        score_quality(make_documents(spark, texts).coalesce(1), model), "quality_score"
    )
    assert scores == pytest.approx(
        [positive / (negative + positive) for negative, positive in exp_logits]
    )


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = QualityModel(None, rng.normal(size=(4, 2)), rng.normal(size=2))
    hidden = rng.normal(size=4)

    def compute_loss():
        exp_logits = np.exp(hidden @ model.output + model.bias)
        return -np.log(exp_logits[1] / exp_logits.sum())

    for parameters, gradients in zip(
        (hidden, model.output, model.bias),
        _compute_gradients(model, hidden, 1),
        strict=True,
    ):
        assert_gradients_match(compute_loss, parameters, gradients)


def test_quality_scores_reflect_class_prior_despite_balanced_sampling(spark):
    docs = make_documents(spark, ["says nothing"] * 1000)
    labels_df = labels(spark, [int(n % 10 > 0) for n in range(1000)])
    model = train_quality_model(docs, labels_df, max_rows=100)
    assert score_quality(docs.limit(1), model).first().quality_score == pytest.approx(
        0.9, abs=0.03
    )


def test_log_odds_and_low_temperature_loss_match_reference_convolution(monkeypatch):
    monkeypatch.setattr(convolution, "_WINDOWS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    network = random_network(rng)
    texts = [rng.integers(0, 50, (n_words, 4)) for n_words in (5, 0, 1, 2, 9, 30)]
    network.embeddings[-1] = 0
    expected = np.array([reference_convolution(network, text) for text in texts])
    assert network.log_odds(texts) == pytest.approx(expected)
    low_temperature_loss = loss_and_gradient(
        network, Batch.of(texts, np.zeros(6), width=3), temperature=1e-9
    )[0]
    assert low_temperature_loss == pytest.approx(np.log1p(np.exp(expected)).sum())


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    network = random_network(rng)
    texts = [rng.integers(0, 8, (n_words, 4)) for n_words in (6, 0, 1, 9)]
    network.embeddings[-1] = 0
    batch = Batch.of(texts, np.array([1, 1, 0, 0]), width=3)
    gradients = loss_and_gradient(network, batch, 2.0)[1]
    for name, parameters in (
        vars(network) | {"embeddings": network.embeddings[:8]}
    ).items():
        assert_gradients_match(
            lambda: loss_and_gradient(network, batch, 2.0)[0],
            parameters,
            getattr(gradients, name),
        )


def test_network_is_accurate_only_after_training():
    rng = np.random.default_rng(5)
    label_values = (np.arange(2400) % 4 == 0).astype(int)
    words = rng.integers(20, 3000, (2400, 40))
    words[label_values == 1, 7] = rng.integers(0, 20, 600)
    texts = list(4 * words[:, :, None] + np.arange(4))

    def compute_accuracy(epochs):
        scores = convolution.fit(
            texts[400:], label_values[400:], np.array([1, 2, 3]), epochs, rng
        ).log_odds(texts[:400])
        return np.mean((scores > np.quantile(scores, 0.75)) == label_values[:400])

    assert compute_accuracy(epochs=0) < 0.7 and compute_accuracy(epochs=2) > 0.97


@parametrize_queries
def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, small_data_dir, folder, query, label, threshold
):
    docs, labels_df = (
        spark.read.parquet(f"{small_data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{folder}/documents.parquet"
    )
    flipped_label = F.when(held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(f"{folder}/labels.parquet")
    assert collect_by_id(query(spark, folder), "score") == pytest.approx(
        collect_by_id(query(spark, small_data_dir), "score")
    )


def test_edge_case_scores_are_independent_of_partitioning(
    spark, quality_model, toxicity_model
):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    for name, score_fn, model in (
        ("quality", score_quality, quality_model),
        ("toxicity", score_toxicity, toxicity_model),
    ):
        scores, coalesced_scores = (
            collect_by_id(score_fn(df, model), f"{name}_score")
            for df in (docs, docs.coalesce(1))
        )
        assert (
            scores == pytest.approx(coalesced_scores)
            and scores[0] == scores[1] == scores[2]
        )
        assert all(0 <= score <= 1 for score in scores)


def test_scorers_satisfy_column_operator_contract(spark, quality_model, toxicity_model):
    assert_column_operator_contract(
        spark, lambda docs: score_quality(docs, quality_model), ["quality_score"]
    )
    assert_column_operator_contract(
        spark, lambda docs: score_toxicity(docs, toxicity_model), ["toxicity_score"]
    )


def test_subword_features_generalise_to_unseen_words(spark):
    texts = [
        " ".join(
            word + ("ish" if n % 2 else "zq") for word in random_text(n, 30).split()
        )
        for n in range(60)
    ]
    model = train_quality_model(
        make_documents(spark, texts), labels(spark, [n % 2 for n in range(60)])
    )
    unseen_docs = make_documents(
        spark, ["wolfish", "wolfzq", texts[1] + " wolfzq pigzq" * 5000]
    )
    good_score, bad_score, mostly_bad_score = collect_by_id(
        score_quality(unseen_docs, model), "quality_score"
    )
    assert good_score > 0.9 and bad_score < 0.1 and mostly_bad_score < 0.1


def test_detects_single_insult_anywhere_in_long_text(spark, toxicity_model):
    long_text = f"the {random_text('long', 30_000)}"
    texts = [
        f"{INSULT.upper()}! {long_text}",
        f"{long_text} «{INSULT}»",
        f"you,{INSULT}",
        long_text,
        None,
        "",
    ]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, texts), toxicity_model), "toxicity_score"
    )
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 3


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words(spark):
    def make_text(n):
        return f"{random_text(n, 3)} drop {'' if n % 2 else random_text(-n, 4)} dead {random_text(n / 2, 7 if n % 2 else 3)}"

    label_values = [n % 2 for n in range(1000)]
    model = train_toxicity_model(
        make_documents(spark, list(map(make_text, range(1000)))),
        labels(spark, label_values),
        epochs=4,
    )
    scores = collect_by_id(
        score_toxicity(
            make_documents(spark, list(map(make_text, range(1000, 1200)))), model
        ),
        "toxicity_score",
    )
    assert np.mean((np.array(scores) >= 0.5) == label_values[:200]) > 0.95


def test_calibrates_threshold_per_language():
    rng = np.random.default_rng(8)
    languages = rng.integers(0, 2, 20_000)
    true_log_odds = rng.normal(-1, 2, 20_000)
    label_values = rng.random(20_000) < sigmoid(true_log_odds)
    thresholds = toxicity.calibrate(
        true_log_odds + 3 * languages, label_values, np.ones(20_000), languages, 3
    )
    assert thresholds[:2] == pytest.approx([0, 3], abs=0.1) and 0 < thresholds[2] < 3


def test_applies_threshold_of_detected_language(spark, toxicity_model):
    model = toxicity.ToxicityModel(
        toxicity_model.network,
        {"en": ["the"], "de": ["der"]},
        np.array([-99, 99, np.inf]),
    )
    docs = make_documents(spark, ["The end", "der Weg, der the", "neither"])
    scores = collect_by_id(score_toxicity(docs, model), "toxicity_score")
    assert scores[0] == pytest.approx(1) and 0 < scores[1] < 1e-9 and scores[2] == 0


@pytest.mark.parametrize(
    ("marks", "quality", "toxic"),
    [([], 0.5, 0), ([None, 7], 0.5, 0), ([1, 1], 0.75, 0.75), ([0, 0], 0.25, 0)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, quality, toxic):
    docs = make_documents(spark, ["some words", None])
    labels_df = labels(spark, marks)
    scored_df = score_toxicity(
        score_quality(docs, train_quality_model(docs, labels_df)),
        train_toxicity_model(docs, labels_df),
    )
    assert [row[2:] for row in scored_df.collect()] == [
        pytest.approx((quality, toxic))
    ] * 2


def test_trains_on_one_empty_example_per_class(spark):
    docs = make_documents(spark, ["", None])
    labels_df = labels(spark, [0, 1])
    scored_df = score_toxicity(
        score_quality(docs, train_quality_model(docs, labels_df)),
        train_toxicity_model(docs, labels_df),
    )
    assert all(0 <= score <= 1 for row in scored_df.collect() for score in row[2:])


def test_stratified_sample_respects_limits_without_truncating_texts(spark):
    texts = [f"{n:010}" for n in range(1000)]
    label_values = [int(n >= 10) for n in range(1000)]
    docs = make_documents(spark, texts)
    labels_df = labels(spark, label_values)
    row_limited = draw_stratified_sample(
        docs.union(docs),
        labels_df.union(labels_df),
        "toxic",
        max_rows=100,
        max_bytes=10**6,
    )
    assert list(np.bincount(row_limited.labels)) == [10, 50] and list(
        row_limited.population
    ) == [10, 990]
    assert [label_values[int(text)] for text in row_limited.texts.to_pylist()] == list(
        row_limited.labels
    )
    byte_limited = draw_stratified_sample(
        docs.repartition(3), labels_df, "toxic", max_rows=100, max_bytes=110
    )
    assert list(np.bincount(byte_limited.labels)) == [5, 5]
    assert set(byte_limited.texts.to_pylist()) < set(row_limited.texts.to_pylist())
