"""Tests for each corpus pipeline stage, and for every query on empty tables."""

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from daybook.llm import queries
from daybook.llm.__main__ import QUERIES, main
from daybook.llm.frames import stage
from daybook.llm.text import with_text_columns
from daybook.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents,
    write_corpus,
)
from tests.support import setting

JUNK, NO_LETTERS, COPY, NEAR_COPY = range(10**6, 10**6 + 4)


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    high_quality_df = docs.join(
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    clean_text = high_quality_df.filter("n_chars > 1000").orderBy("doc_id").first().text
    # Synthetic cases derived from one clean document.
    cases = {
        JUNK: clean_text.upper().replace(" ", "!! "),
        NO_LETTERS: None,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} the end",
    }
    docs = docs.union(
        create_local_df(
            spark,
            [(*case, None, None, None) for case in cases.items()],
            TABLE_SCHEMAS["documents"],
        )
    )
    dropped_by_stage = []
    for name, apply in corpus_pipeline.PIPELINE_STAGES[:-1]:
        filtered_df = stage(apply(spark, docs, data_dir), name)
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped_by_stage.append(collect_doc_ids(docs) - collect_doc_ids(filtered_df))
        docs = filtered_df
    assert [dropped_ids & set(cases) for dropped_ids in dropped_by_stage] == [
        {JUNK},
        {NO_LETTERS},
        {COPY, NEAR_COPY},
    ]
    assert (
        len(
            (dropped_by_stage[0] | dropped_by_stage[1])
            & collect_doc_ids(high_quality_df)
        )
        <= 0.01 * high_quality_df.count()
    )
    assert collect_doc_ids(corpus_pipeline.run(spark, data_dir)) == collect_doc_ids(
        docs
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, small_data_dir, name, apply
):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    extra_columns = [
        f"'mine' AS {column}"
        for column in ("row", "quality_score", "lang_pred", "kept", "length")
    ]
    docs = create_local_df(spark, rows, TABLE_SCHEMAS["documents"]).selectExpr(
        "*", *extra_columns
    )
    result = apply(spark, docs, small_data_dir)
    if name == corpus_pipeline.PIPELINE_STAGES[-1][0]:
        assert result.filter("piece = 0").count() == len(rows)
    else:
        assert (
            result.columns == docs.columns
            and result.exceptAll(docs).isEmpty()
            and not result.isEmpty()
        )


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, small_data_dir, folder):
    main(["token_round_trips", "--input", small_data_dir, "--output", folder])
    output_df = spark.read.parquet(f"{folder}/token_round_trips")
    assert collect_doc_ids(output_df) == collect_doc_ids(
        queries.read_documents(spark, small_data_dir)
    )


def test_cli_writes_sequences_matching_packing_plan(spark, small_data_dir, folder):
    corpus_pipeline.main(["--input", small_data_dir, "--output", folder])
    sequences = dict(
        spark.read.parquet(f"{folder}/sequences")
        .select("sequence_id", "token_ids")
        .collect()
    )
    pieces = corpus_pipeline.run(spark, small_data_dir).collect()
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_operator_does_not_modify_session_config(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with setting(spark, key, "1000"):
        spark.conf.unset(key)
        with_text_columns(
            make_documents(spark, ["a"]), lambda texts: [texts], "copy string"
        )
        assert spark.conf.get(key, None) is None


@pytest.fixture(scope="module")
def long_corpus(spark, small_data_dir, tmp_path_factory):
    """Write the labelled samples plus a clean text repeated to 10 MB (ID ``COPY``). Return the directory and that text."""
    docs, labels = (
        spark.read.parquet(f"{small_data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_rows = docs.join(labels, "doc_id").orderBy("doc_id").collect()
    clean_text = next(
        row.text
        for row in labelled_rows
        if row.quality and not row.toxic and row.n_chars > 1000
    )
    text = "\n".join([clean_text] * (10**7 // len(clean_text) + 1))
    tables = {
        "documents": [*labelled_rows, (COPY, text)],
        "labels": labels.collect(),
        "benchmark": [(0, clean_text)],
    }
    return (
        write_corpus(
            tmp_path_factory.mktemp("long"), **tables, pages=[(COPY, "u", text)]
        ),
        text,
    )


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (
            queries.archived_pages,
            lambda row, text: row.payload_digest
            == hashlib.sha1(text.encode()).hexdigest(),
        ),
        (queries.quality_scores, lambda row, _: row.predicted == 1),
        (queries.near_duplicates, lambda row, _: not row.kept),
        (queries.document_languages, lambda row, _: row.score > 0.9),
        (
            queries.token_round_trips,
            lambda row, text: row.decoded_sha256
            == hashlib.sha256(text.encode()).hexdigest(),
        ),
        (
            queries.quality_rule_verdicts,
            lambda row, text: row.n_words == row.n_repeat_words == len(text.split()),
        ),
        (queries.toxicity_scores, lambda row, _: row.predicted == 0),
        (
            queries.document_shards,
            lambda row, text: row.text_crc32 == zlib.crc32(text.encode()),
        ),
        (
            queries.importance_ranks,
            lambda row, text: row.n_features == len(re.findall(r"[^\W_]+", text)),
        ),
        (
            queries.token_alignments,
            lambda row, _: row.n_links == row.n_a + row.n_b - row.n_groups > 10**6,
        ),
    ],
    ids=lambda value: value.__name__.strip("<>"),
)
def test_queries_handle_10mb_document(spark, long_corpus, query, holds):
    data_dir, text = long_corpus
    (row,) = (row for row in query(spark, data_dir).collect() if row[0] == COPY)
    assert holds(row, text)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_10mb_document(spark, long_corpus, name, apply):
    data_dir, text = long_corpus
    result = apply(
        spark,
        queries.read_documents(spark, data_dir).filter(f"doc_id = {COPY}"),
        data_dir,
    ).collect()
    if name == corpus_pipeline.PIPELINE_STAGES[-1][0]:
        assert sum(piece.length for piece in result) > len(text.split())
    else:
        assert [row.text == text for row in result] == [True]
