"""Tests for the quality rule projection against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from daybook.llm import queries
from daybook.llm.quality_rules import DEFAULT_RULES, Rule, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_column_operator_contract,
    collect_by_id,
    make_documents,
    get_executed_plan,
    random_text,
    split_words,
    write_corpus,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_sentences(n_lines, ending="."):
    return [
        f"The {random_text(n, 4)} of {random_text(-n - 1, 4)}{ending}"
        for n in range(n_lines)
    ]


def test_counts_match_reference_for_edge_cases_and_thresholds(spark, tmp_path):
    rng = random.Random(10)
    fuzz_texts = [
        "".join(rng.choices([*"aAb#<é😀", " ", " ", "\n", "\r\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    boundary_texts = [
        random_text(1, 49),
        random_text(1, 50),
        "x " * 30 + random_text(1, 30),
        "x " * 31 + random_text(1, 30),
        "a a a",
        "a a a a",
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, *boundary_texts]
    verdicts_df = queries.quality_rule_verdicts(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert [row[1:7] for row in verdicts_df.orderBy("doc_id").collect()] == list(
        map(base_counts, texts)
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_sample_document_verdicts_match_labels(spark, data_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, data_dir)
    texts = collect_by_id(queries.read_documents(spark, data_dir), "text")
    assert [row[1:7] for row in verdicts_df.orderBy("doc_id").collect()] == list(
        map(base_counts, texts)
    )
    labelled_pdf = (
        verdicts_df.where("n_words >= 50")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() > 0.99


def test_each_default_rule_flags_only_its_own_violation(spark):
    clean_text = "\n".join(make_sentences(10))
    violations = {
        "n_words": make_sentences(1)[0],
        "repeat_word_ratio": " ".join(make_sentences(5) * 2),
        "mean_word_length": f"{clean_text} {'long' * 300}",
        "symbol_ratio": f"{clean_text} {'#' * 30}",
        "letter_word_ratio": f"{clean_text} {' '.join(map(str, range(1000, 1060)))}",
        "capital_word_ratio": clean_text.upper().replace(" OF ", " of "),
        "stop_word_ratio": random_text(0, 100),
        "dup_line_ratio": "\n".join([" ".join(make_sentences(10)), *["menu"] * 4]),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in make_sentences(10)),
        "ellipsis_line_ratio": "\n".join(make_sentences(10, "...")),
    }
    assert list(violations) == [rule.measure for rule in DEFAULT_RULES]
    failed_rules = collect_by_id(
        apply_quality_rules(make_documents(spark, [clean_text, *violations.values()])),
        "failed_rules",
    )
    assert failed_rules == [[], *([measure] for measure in violations)]


def test_custom_rules_and_stop_words(spark):
    docs = make_documents(spark, ["l'a b", "l'a b c", "l'a", None])
    rules = [
        Rule("n_words", 2, 3),
        Rule("stop_word_ratio", at_least=0.5),
        Rule("n_lines"),
    ]
    assert collect_by_id(apply_quality_rules(docs, rules, ["l'a"]), "kept") == [
        True,
        False,
        False,
        False,
    ]
    assert collect_by_id(apply_quality_rules(docs, [], []), "kept") == [True] * 4
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(docs, [Rule("beauty", 1)])


def test_satisfies_column_operator_contract(spark):
    assert_column_operator_contract(
        spark, apply_quality_rules, ["n_words", "failed_rules", "kept"]
    )


def test_plan_splits_words_and_lines_once_without_python_udf_or_shuffle(
    spark, small_data_dir
):
    plan = get_executed_plan(
        apply_quality_rules(spark.read.parquet(f"{small_data_dir}/documents.parquet"))
    )
    assert plan.count("split(") == 2 and not any(
        node in plan for node in ("Python", "Exchange", "Generate")
    )
