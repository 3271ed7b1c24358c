"""Size-limited, deterministic samples of labelled documents for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import sanitize_text
from daybook.runtime import cached
from daybook.sources.tables import create_local_df

FOLDS = 5


@dataclass(frozen=True)
class Sample:
    """Untruncated texts in random order, their labels, and the population counts of labels 0 and 1."""

    texts: pa.Array
    labels: np.ndarray
    population: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The smoothed log odds of label 1 among all labelled documents."""
        return float(np.log((self.population[1] + 1) / (self.population[0] + 1)))

    @property
    def weights(self) -> np.ndarray:
        """Sample weights that restore the population's class proportions. Their mean is 1."""
        class_priors = self.population / self.population.sum()
        return (
            class_priors[self.labels]
            * len(self.labels)
            / np.bincount(self.labels)[self.labels]
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_rows`` documents and ``max_bytes`` of text, giving labels 0 and 1 half of each budget.

    Documents are sampled in ``doc_id`` hash order, so the result is independent of partitioning. Other labels,
    including nulls, are ignored. Rows are deduplicated by id, keeping the maximum label and text.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, sanitize_text().alias("text"))
    valid_labels = labels.select(
        doc_id, F.col(label_col).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_metadata = (
        texts.select("doc_id", F.octet_length("text").alias("size"))
        .join(valid_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.max("size").alias("size"))
        .withColumn("draw", F.xxhash64("doc_id") / 2.0**64 + 0.5)
    )
    with cached(doc_metadata):
        label_counts = dict(doc_metadata.groupBy("label").count().collect())
        population = [label_counts.get(label, 0) for label in (0, 1)]
        # Pre-filter to about twice the required number of rows per label.
        is_candidate = F.col("draw") * F.lit(population)[F.col("label")] <= max_rows
        candidates = (
            doc_metadata.filter(is_candidate)
            .orderBy("draw", "doc_id")
            .limit(4 * max_rows)
            .collect()
        )

    selected = []
    remaining_rows = [max_rows // 2] * 2
    remaining_bytes = [max_bytes // 2] * 2
    for row in candidates:
        if remaining_rows[row.label] and row.size <= remaining_bytes[row.label]:
            remaining_rows[row.label] -= 1
            remaining_bytes[row.label] -= row.size
            selected.append((row.doc_id, row.label, len(selected)))
    sample_ids = create_local_df(
        docs.sparkSession, selected, "doc_id bigint, label int, place int"
    )
    sampled = (
        texts.join(F.broadcast(sample_ids), "doc_id")
        .groupBy("place", "label")
        .agg(F.max("text").alias("text"))
    )
    table = sampled.toArrow().sort_by("place")
    return Sample(
        table["text"].combine_chunks(), table["label"].to_numpy(), np.array(population)
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
