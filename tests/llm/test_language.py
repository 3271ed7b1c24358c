"""Tests for language identification on held-out documents and synthetic languages mixed in known proportions."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import language, queries
from daybook.llm.language import (
    estimate_shares,
    identify_languages,
    train_language_model,
)
from daybook.llm.samples import held_out
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_column_operator_contract,
    collect_by_id,
    make_documents,
    random_text,
)

SYLLABLES = {
    "aa": ("ta", "ko", "mi", "ne"),
    "bb": ("sch", "ür", "ei", "ne"),
    "cc": ("да", "ло", "ри", "ну"),
}


def make_multilingual_text(seed=0, **n_words):
    return " ".join(
        random_text(seed, count, SYLLABLES[lang]) for lang, count in n_words.items()
    )


def train(spark, rows):
    return train_language_model(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_multilingual_text("training", **{lang: 2000})) for lang in SYLLABLES
    ]
    return train(spark, [*rows, *[rows[0]] * 20, (None, "unlabelled"), ("aa", None)])


def test_held_out_accuracy_does_not_depend_on_held_out_labels(spark, data_dir, folder):
    docs = queries.read_documents(spark, data_dir)
    predictions_df = queries.document_languages(spark, data_dir)
    test_set = predictions_df.where("held_out").join(docs, "doc_id").toPandas()
    assert (
        test_set.lang_pred == test_set.lang
    ).mean() > 0.98 and test_set.score.between(0, 1).all()
    relabelled_df = docs.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    ).drop("source")
    relabelled_df.write.parquet(f"{folder}/documents.parquet")
    assert sorted(queries.document_languages(spark, folder).collect()) == sorted(
        predictions_df.collect()
    )


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [
        {"bb": 200},
        {"aa": 140, "bb": 60},
        {"aa": 40, "bb": 60, "cc": 100},
        {"aa": 20_000, "cc": 30_000},
    ]
    predictions_df = identify_languages(
        make_documents(
            spark, [make_multilingual_text(**mixture) for mixture in mixtures]
        ),
        model,
    )
    for row, mixture in zip(
        predictions_df.orderBy("doc_id").collect(), mixtures, strict=True
    ):
        shares = {
            lang: count / sum(mixture.values()) for lang, count in mixture.items()
        }
        assert row.lang_shares == pytest.approx(
            shares, abs=0.03
        ) and row.lang_pred == max(shares, key=shares.get)
        assert row.lang_score == pytest.approx(max(shares.values()), abs=0.03)


def test_penalty_suppresses_language_of_single_foreign_word(spark, model):
    docs = make_documents(spark, [make_multilingual_text(aa=200, cc=1)])
    assert identify_languages(docs, model).first().lang_shares == {"aa": 1}
    assert set(
        identify_languages(docs, model, penalty=0, penalty_per_word=0)
        .first()
        .lang_shares
    ) == {"aa", "cc"}


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(9).random((2, 100)) ** 4
    shares = estimate_shares(likelihoods, np.array([30, 70]), np.full((2, 2), 0.5))
    grid = np.linspace(0, 1, 2001)[:, None]
    log_likelihoods = np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1])
    expected = [
        grid[doc_log_likelihoods.sum(axis=1).argmax(), 0]
        for doc_log_likelihoods in np.hsplit(log_likelihoods, [30])
    ]
    assert shares[0] == pytest.approx(expected, abs=0.002) and shares.sum(
        axis=0
    ) == pytest.approx([1, 1])


def test_word_likelihoods_match_reference_ngram_counts(spark):
    def extract_ngrams(word):
        return [
            f" {word} "[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(word) + 3 - n)
        ]

    texts = {"aa": "tako mine ko ne", "bb": "schür eine ne ei"}
    words = ["ne", "eine", "ko", "mi"]
    counts_per_lang = [
        Counter(ngram for word in text.split() for ngram in extract_ngrams(word))
        for text in texts.values()
    ]
    log_likelihoods = np.array(
        [
            [
                sum(
                    math.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**16)
                    for ngram in extract_ngrams(word)
                )
                / 4
                for word in words
            ]
            for counts in counts_per_lang
        ]
    )
    actual = train(spark, texts.items()).word_log_likelihoods(pa.array(words))
    assert actual == pytest.approx(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -12), abs=1e-4
    )


def test_selected_mixture_matches_exhaustive_search(model):
    rng = np.random.default_rng(10)
    for seed in range(40):
        n_words = {lang: int(rng.choice([0, 1, 2, 4, 30])) for lang in SYLLABLES}
        log_likelihoods = model.word_log_likelihoods(
            pa.array(f"ne {make_multilingual_text(seed, **n_words)}".split())
        ).astype(float)
        shares_by_score = {}
        for subset in (
            list(indices)
            for size in (1, 2, 3)
            for indices in combinations(range(3), size)
        ):
            likelihoods = np.exp(log_likelihoods[subset])
            shares = np.full(len(subset), 1 / len(subset))
            for _ in range(300):
                shares = shares * (likelihoods / (shares @ likelihoods)).mean(axis=1)
            shares_by_score[np.log(shares @ likelihoods).sum() - 12 * len(subset)] = (
                dict(zip(subset, shares, strict=True))
            )
        actual = language.select_mixtures(
            log_likelihoods, np.array([log_likelihoods.shape[1]]), np.array([12.0])
        )[0][:, 0]
        expected = shares_by_score[max(shares_by_score)]
        assert {n: share for n, share in enumerate(actual) if share} == pytest.approx(
            expected, abs=1e-3
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "½ ² ★ ́", "中", "4x4"]
    docs = make_documents(spark, texts)
    rows, coalesced_rows = (
        identify_languages(df, model).orderBy("doc_id").collect()
        for df in (docs, docs.coalesce(1))
    )
    assert rows == coalesced_rows
    for text, row in zip(texts, rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.lang_score <= 1
        else:
            assert row[2:] == ("und", 0, {})


def test_handles_ties_and_single_language_or_empty_models(spark):
    docs = make_documents(spark, ["word"])
    cases = {("b", "a"): ("a", 0.5), ("b",): ("b", 1), (): ("und", 0)}
    for langs, expected in cases.items():
        assert (
            identify_languages(
                docs, train(spark, [(lang, "word") for lang in langs])
            ).first()[2:4]
            == expected
        )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        train(
            spark,
            [(str(number), "word") for number in range(language.MAX_LANGUAGES + 1)],
        )


def test_identify_languages_satisfies_column_operator_contract(spark, model):
    added_columns = ["lang_pred", "lang_score", "lang_shares"]
    assert_column_operator_contract(
        spark, lambda docs: identify_languages(docs, model), added_columns
    )


def test_handles_invalid_utf8(spark, model):
    docs = spark.sql(
        "SELECT 0L AS doc_id, concat('tako ', string(X'FFFE'), ' miko') AS text"
    )
    assert collect_by_id(identify_languages(docs, model), "lang_pred") == ["aa"]
