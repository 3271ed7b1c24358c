"""An exact prefix-filtering index of candidate documents, keyed by their rarest shingles.

With shingles globally ordered by ascending frequency, the overlap of two documents is bounded by each one's suffix
length from their first common shingle. Similar documents must therefore share a shingle in both prefixes, with a
suffix long enough for the other's size (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
A document that narrowly misses the similarity threshold for a large component has too short a suffix by that
point, so it is never compared with the component's members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.sql import exprs
from daybook.llm.frames import join_salted, look_up, salt_bitmask, stage
from daybook.llm.minhash import MinHash
from daybook.llm.text import iter_chunk_slices


def prefix_postings(docs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a posting for each ``shingle`` that could be the first one a document shares with a near-duplicate.

    ``docs`` has ``doc_id``, ``component_id`` and ``n_shingles``. ``most_shared`` is the document's suffix length
    from that shingle, an upper bound on the overlap. Any two near-duplicates in different components have a
    posting for the same shingle, and the smaller document's posting is not ``larger_only``.
    """
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    # Shingles unique to one component come first in the global order and are omitted.
    shingles_by_doc = _shared_shingles(texts.join(docs, "doc_id"), minhash).groupBy(
        "doc_id"
    )
    min_overlap = f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    prefixes = (
        shingles_by_doc.agg(
            F.expr(
                "sort_array(collect_set(struct(frequency, shingle))).shingle AS shingles"
            )
        )
        .join(docs, "doc_id")
        .selectExpr(
            *docs.columns,
            "bigint(size(shingles)) AS n_shared",
            f"slice(shingles, 1, int(greatest(size(shingles) - {min_overlap} + 1, 0))) AS prefix",
        )
        .selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)")
    )
    max_match_size = f"(n_shared - place) * {numerator + denominator} div {numerator} - n_shingles AS reach"
    with_bounds = prefixes.selectExpr(
        *docs.columns, "shingle", "n_shared - place AS most_shared", max_match_size
    )
    postings = stage(with_bounds, "postings")

    has_candidate = "exists(rivals, rival -> rival.component_id != component_id AND {} rival.is_size AND rival.bound <= {})"
    return (
        look_up(postings, _top_group_bounds(postings), "shingle", "doc_id")
        .filter(
            f"{has_candidate.format('', 'reach')} AND {has_candidate.format('NOT', '-n_shingles')}"
        )
        .selectExpr(
            "doc_id",
            "component_id",
            "shingle",
            "most_shared",
            "reach < n_shingles AS larger_only",
        )
    )


def _shared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id``, ``shingle`` and ``frequency`` for shingles that occur in multiple components of ``texts``.

    Each chunk of texts is pre-aggregated to one row per distinct shingle. Only the counts are shuffled by shingle
    alone; document ids are joined back with salting to avoid skew on frequent shingles.
    """

    def build_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(pc.binary_length(batch["text"]).to_numpy())
        ):
            shingle_sets = minhash.hashed_sets(chunk["text"])
            ids = chunk.select(["doc_id", "component_id"]).take(
                np.repeat(np.arange(len(chunk)), list(map(len, shingle_sets)))
            )
            table = pa.table(ids).append_column(
                "shingle", [np.concatenate(shingle_sets).view(np.int64)]
            )
            aggs = [
                ("component_id", "min"),
                ("component_id", "max"),
                ("doc_id", "min"),
                ("doc_id", "list"),
            ]
            yield from table.group_by("shingle", use_threads=False).aggregate(
                aggs
            ).to_batches()

    ddl = "shingle long, component_id_min long, component_id_max long, doc_id_min long, doc_id_list array<long>"
    posting_lists = stage(texts.mapInArrow(build_posting_lists, ddl), "shingle-holders")
    aggs = exprs(
        "sum(size(doc_id_list)) AS frequency",
        "min(component_id_min) < max(component_id_max) AS is_shared",
    )
    shared = (
        posting_lists.groupBy("shingle")
        .agg(*aggs, salt_bitmask("doc_id_min"))
        .filter("is_shared")
    )
    joined = join_salted(posting_lists, shared, "shingle", "doc_id_min")
    return joined.select(
        F.explode("doc_id_list").alias("doc_id"), "shingle", "frequency"
    )


def _top_group_bounds(postings: DataFrame) -> DataFrame:
    """Return, per shingle, the two components with the smallest documents and the two with the largest ``reach``.

    Keeping two lets every posting find the best bound outside its own component. ``reach``, the size of the
    largest document a posting can match, is returned negated.
    """
    unpivot_expr = "stack(2, true, n_shingles, false, -reach) AS (is_size, bound)"
    grouped = postings.selectExpr("shingle", "component_id", unpivot_expr).groupBy(
        "shingle", "is_size", "component_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("shingle", "is_size").orderBy("bound", "component_id")
    )
    top_bounds = (
        grouped.agg(F.min("bound").alias("bound"))
        .withColumn("place", rank)
        .filter("place <= 2")
    )
    return top_bounds.groupBy("shingle").agg(
        F.collect_list(F.struct("is_size", "component_id", "bound")).alias("rivals")
    )
