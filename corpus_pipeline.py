"""Build packed training sequences from raw documents: filter by quality and language, deduplicate, pack.

Each stage takes the session, the output of the previous stage, and the directory of the tables used to
train the models. All but the last return documents. Every stage loads each text in full, so task memory
grows with the longest document, and calls ``limit_arrow_batch_size`` on the session.

``python corpus_pipeline.py --input tables/ --output out/`` writes the token sequences.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.frames import stage, unwrap_rows
from daybook.llm.language import UNDETERMINED, identify_languages
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.quality_model import MIN_QUALITY_SCORE, score_quality
from daybook.llm.text import limit_arrow_batch_size
from daybook.runtime import build_session
from daybook.sources.tables import write_table

# Minimum fraction of a document that must be in a single known language.
MAIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier, preserving all columns.

    Null text is scored as empty text. Duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    scored_df = score_quality(
        _wrap_rows(docs), queries.fit_quality_model(spark, sf_dir)
    )
    return unwrap_rows(
        scored_df.filter(F.col("quality_score") >= MIN_QUALITY_SCORE), "row", {}
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents with a known dominant language, preserving all columns.

    Documents whose text is null or has no letters are dropped. Duplicate rows are kept or dropped together.
    Empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    predictions_df = identify_languages(
        _wrap_rows(docs), queries.fit_language_model(spark, sf_dir)
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MAIN_LANGUAGE_SCORE
    )
    return unwrap_rows(predictions_df.filter(is_known_language), "row", {})


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Documents with a null id, null text or no words are not clustered. Duplicate rows are kept or dropped
    together. Empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing plan: the position of each document chunk in the training sequences.

    Input columns other than ``doc_id`` are dropped. Null text is treated as an empty document, long documents
    are split into chunks, and duplicate rows are packed separately. Empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return queries.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output in the shared directory."""
    return _apply_stages(PIPELINE_STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences planned by ``run``, with their ``token_ids`` and their chunks' ``doc_ids`` and ``offsets``."""
    return queries.build_token_sequences(
        _apply_stages(PIPELINE_STAGES[:-1], spark, sf_dir)
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Filter, deduplicate and pack a corpus, and write the table ``sequences``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which the sequences are written"
    )
    options = parser.parse_args(arguments)
    write_table(
        build_training_sequences(build_session(), options.input),
        options.output,
        "sequences",
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_documents(spark, sf_dir)
    for name, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text``, so score columns cannot overwrite input columns of the same name."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    main()
