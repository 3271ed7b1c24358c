"""Entry points that run each operator with its production settings, as ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``) and
``benchmark`` (``text``). Vocabularies are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. Queries that process text call ``limit_arrow_batch_size`` on the session.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, warc
from daybook.llm.alignment import align_tokens, count_links, score_links
from daybook.llm.frames import stage
from daybook.llm.importance import (
    sample_by_weight,
    fit_importance,
    add_importance_weights,
)
from daybook.llm.language import LanguageModel, identify_languages, train_language_model
from daybook.llm.near_duplicates import near_duplicate_groups
from daybook.llm.neighbour_graph import build_graph
from daybook.llm.neighbour_search import search_with_recall
from daybook.llm.packing import assemble_sequences, pack_pieces
from daybook.llm.quality_model import (
    MIN_QUALITY_SCORE,
    QualityModel,
    score_quality,
    train_quality_model,
)
from daybook.llm.quality_rules import apply_quality_rules
from daybook.llm.samples import held_out
from daybook.llm.sharding import assign_shards, text_size
from daybook.llm.text import limit_arrow_batch_size
from daybook.llm.tokenizer_pair import TokenizerPair
from daybook.llm.tokenizing import tokenize_into_pieces
from daybook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from daybook.llm.url_filter import ALLOW, BLOCK, RULE_DDL, apply_url_rules
from daybook.runtime import new_work_path
from daybook.sources.tables import create_local_df, repartition_small_scan

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
N_SHARDS = 8
QUERY_SAMPLE_INTERVAL = 100
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back. Corrupt byte ranges are logged to a quarantine directory."""
    work_dir = new_work_path(spark, "crawl")
    warc.write_archives(_read_table(spark, data_dir, "pages"), f"{work_dir}/archives")
    index = stage(
        warc.index_archives(warc.read_archives(spark, f"{work_dir}/archives")),
        "archive-index",
    )
    warc.select_gaps(index).write.parquet(f"{work_dir}/quarantine")
    return warc.resolve_revisits(index).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY_SCORE``."""
    scored = score_quality(
        read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return _predictions(scored, "quality_score", MIN_QUALITY_SCORE)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the number of languages detected in it."""
    return identify_languages(
        read_documents(spark, data_dir), fit_language_model(spark, data_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.size("lang_shares").alias("n_languages"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by ``QUERY_SAMPLE_INTERVAL``.

    Every row also includes the search's ``beam`` width and its ``sample_recall``, measured against exact search.
    """
    embeddings = _read_table(spark, data_dir, "embeddings")
    search = search_with_recall(
        build_graph(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )
    beam, recall = max(search.recall_by_beam.items())
    return search.neighbours.withColumns(
        {"beam": F.lit(beam).cast("long"), "sample_recall": F.lit(recall)}
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return bpe.encode(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        bpe.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and failed rules. ``base_failed`` flags very short or highly repetitive text."""
    return apply_quality_rules(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the threshold for its language."""
    model = train_toxicity_model(
        _read_table(spark, data_dir, "documents"),
        _read_training_rows(spark, data_dir, "labels"),
    )
    return _predictions(
        score_toxicity(read_documents(spark, data_dir), model),
        "toxicity_score",
        TOXICITY_THRESHOLD,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``N_SHARDS`` shards of near-equal byte size, partitioned by language, source and size."""
    doc_metadata = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        text_size().alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    dimensions = ("lang", "source", "size")
    return assign_shards(
        doc_metadata,
        dimensions,
        n_shards=N_SHARDS,
        size=F.col("size"),
        group="text_hash",
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and allow/block verdict."""
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_local_df(spark, URL_RULES, RULE_DDL)).drop(
        "url"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    docs = read_documents(spark, data_dir)
    weighted = add_importance_weights(
        docs, fit_importance(docs, _read_table(spark, data_dir, "benchmark"))
    )
    return sample_by_weight(
        weighted.select("doc_id", "n_words", "n_features", "weight")
    ).drop("n_words")


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    paths = (
        _tokenizer_path(tokenizer_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned = align_tokens(
        read_documents(spark, data_dir), TokenizerPair.from_files(*paths)
    ).selectExpr(
        "doc_id",
        "a_ids",
        "b_ids",
        "path",
        "n_groups",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )
    # Stage the alignments: tokenisation dominates the runtime, and both the counts and the scores need its output.
    staged = stage(aligned, "alignments", "zstd")
    return score_links(staged, count_links(staged)).select(
        "doc_id",
        bpe.token_count("a_ids").alias("n_a"),
        bpe.token_count("b_ids").alias("n_b"),
        "n_groups",
        F.length("path").cast("long").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the session's Arrow batch size and read the documents, repartitioning if the scan is small."""
    limit_arrow_batch_size(spark)
    return repartition_small_scan(_read_table(spark, data_dir, "documents"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in the training split."""
    return train_quality_model(
        _read_table(spark, data_dir, "documents"),
        _read_training_rows(spark, data_dir, "labels"),
    )


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the n-gram language identification model on the documents in the training split."""
    return train_language_model(read_documents(spark, data_dir).filter(~held_out()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack the pieces, replacing their token ids with a checksum."""
    pieces = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def build_token_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build training sequences of token ids with the same layout as ``build_packing_plan``."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        docs,
        _tokenizer_path(tokenizer_dir, "word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_training_rows(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return _read_table(spark, data_dir, table_name).filter(~held_out())


def _predictions(scored: DataFrame, score_col: str, threshold: float) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
