"""Align the output of two tokenizers on the same texts, for cross-tokenizer distillation.

A link is a pair of an A token and a B token whose byte ranges overlap. Token boundaries shared by both
tokenizers split a text into groups. Link counts over a corpus show which A tokens each B token maps to.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.bpe import TOKEN_ID_DTYPE
from daybook.llm.frames import look_up, stage, unwrap_rows
from daybook.llm.merge_path import Overlaps, find_overlaps
from daybook.llm.text import (
    CHUNK_BYTES,
    binary_to_numpy,
    numpy_to_binary,
    concat_segments,
    offsets_of,
    iter_chunk_slices,
    with_text_columns,
)
from daybook.llm.tokenizer_pair import PairEncoder, TokenizerPair

ALIGNMENT_DDL = (
    "a_ids binary, b_ids binary, path binary, n_groups bigint, groups string"
)
# Bit flags in each ``path`` byte, set when the link is the last one for its A or B token.
A_ENDS, B_ENDS = 1, 2
# Each pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 4_000_000

_LINK_COLUMNS = ("a_ids", "b_ids", "path")
_SCORE_COLUMNS = ("n_best", "count_sum")
_LINKS_PER_CHUNK = 1 << 19


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Align the full ``text``, prefixed with a space, and add or replace the ``ALIGNMENT_DDL`` columns.

    No token is treated as special. IDs are little-endian unsigned 32-bit integers. ``path`` has one byte per
    link, in order, which ``explode_links`` decodes. ``groups`` formats the IDs as ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null or empty, or if either tokenization fails to reproduce its bytes.
    All rows, including duplicates, and all other columns are preserved. Empty input gives empty output.
    Task memory grows with the longest text.
    """
    token_lengths = [
        pc.binary_length(tokens).to_numpy()
        for tokens in (tokenizers.a_tokens, tokenizers.b_tokens)
    ]
    cache = {}

    def align_chunk(texts: pa.Array) -> list:
        if not cache:
            cache.update(
                encoder=PairEncoder(tokenizers),
                spellings=_build_id_strings(max(map(len, token_lengths))),
            )
        packed_ids = cache["encoder"].encode(texts)
        a_ids, b_ids = (
            binary_to_numpy(column, TOKEN_ID_DTYPE) for column in packed_ids
        )
        # Every text ends on a token boundary in both tokenizers, so the chunk can be aligned as one sequence.
        links = find_overlaps(
            np.cumsum(token_lengths[0][a_ids]), np.cumsum(token_lengths[1][b_ids])
        )
        a_ends = np.diff(links.a, append=len(a_ids))
        b_ends = np.diff(links.b, append=len(b_ids))
        path = (A_ENDS * a_ends + B_ENDS * b_ends).astype(np.uint8)
        link_offsets = np.searchsorted(
            links.a, offsets_of(_byte_lengths(packed_ids[0]) // TOKEN_ID_DTYPE.itemsize)
        )
        group_offsets = np.append(links.group, links.group.max(initial=-1) + 1)[
            link_offsets
        ]
        groups = _format_groups(a_ids, b_ids, links, group_offsets, cache["spellings"])
        return [
            *packed_ids,
            numpy_to_binary(path, link_offsets),
            np.diff(group_offsets),
            groups,
        ]

    return with_text_columns(docs, align_chunk, ALIGNMENT_DDL, CHUNK_BYTES // 2)


def explode_links(aligned: DataFrame) -> DataFrame:
    """Return one row per link: ``doc_id``, ``group_no``, ``a_place``, ``b_place`` and both token IDs.

    Group numbers and token positions are zero-based within each text.
    """

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            path, link_counts, pairs = (
                binary_to_numpy(chunk["path"], np.uint8),
                _byte_lengths(chunk["path"]),
                _pack_id_pairs(chunk),
            )
            row_indices = np.repeat(np.arange(len(chunk)), link_counts)
            prefix_sums = map(
                offsets_of,
                (path == A_ENDS | B_ENDS, path & A_ENDS > 0, path & B_ENDS > 0),
            )
            positions = (
                prefix_sum[:-1] - prefix_sum[offsets_of(link_counts)[row_indices]]
                for prefix_sum in prefix_sums
            )
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(row_indices),
                    *positions,
                    pairs >> 32,
                    pairs & 0xFFFFFFFF,
                ],
                column_names,
            )

    column_names = ["doc_id", "group_no", "a_place", "b_place", "a_id", "b_id"]
    rows = aligned.select(F.col("doc_id").cast("long"), *_LINK_COLUMNS)
    return rows.mapInArrow(
        explode_batches, ", ".join(f"{name} bigint" for name in column_names)
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count ``n_links`` per ``a_id`` and ``b_id``; ``is_best`` marks each ``b_id``'s top pairs, including ties.

    Map-side pre-aggregation keeps frequent pairs from becoming hot keys. Duplicate rows are counted each time.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield pa.record_batch(
                pc.value_counts(_pack_id_pairs(chunk)).flatten(), ["pair", "n"]
            )

    totals = (
        aligned.select(*_LINK_COLUMNS)
        .mapInArrow(count_pairs, "pair bigint, n bigint")
        .groupBy("pair")
        .sum("n")
    )
    counts = totals.selectExpr(
        "pair >> 32 AS a_id", f"pair & {0xFFFFFFFF} AS b_id", "`sum(n)` AS n_links"
    )
    return counts.withColumn(
        "is_best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add or replace each row's ``n_best`` (links marked best in ``counts``) and ``count_sum`` (sum of link counts).

    ``counts`` may come from another corpus. Missing pairs contribute nothing, and rows without links get
    zeros. The counts are broadcast if there are at most ``MAX_BROADCAST_PAIRS`` pairs, and joined otherwise.
    """
    pair_counts = stage(
        counts.selectExpr("(bigint(a_id) << 32) + b_id AS pair", "is_best", "n_links"),
        "link-counts",
    )
    rows = aligned.select(F.struct("*").alias("row"))
    scored = (
        _score_with_broadcast(rows, pair_counts)
        if pair_counts.count() <= MAX_BROADCAST_PAIRS
        else _score_with_join(rows, pair_counts)
    )
    return unwrap_rows(
        scored, "row", {name: F.coalesce(name, F.lit(0)) for name in _SCORE_COLUMNS}
    )


def _score_with_broadcast(rows: DataFrame, pair_counts: DataFrame) -> DataFrame:
    pairs, is_best, n_links = (
        column.to_numpy() for column in pair_counts.toArrow().sort_by("pair").columns
    )
    # Append a sentinel entry for pairs missing from the lookup table.
    lookup = (
        np.append(pairs, np.iinfo(np.int64).max),
        np.append(is_best, False),
        np.append(n_links, 0),
    )
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(lookup)

    def score(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        lookup_keys, *lookup_values = broadcast_lookup.value
        for chunk in _iter_chunks(
            pa.record_batch(list(columns), _LINK_COLUMNS) for columns in batches
        ):
            encoded_pairs = pa.array(_pack_id_pairs(chunk)).dictionary_encode()
            unique_pairs, codes = (
                encoded_pairs.dictionary.to_numpy(),
                encoded_pairs.indices.to_numpy(),
            )
            indices = np.searchsorted(lookup_keys, unique_pairs)
            indices[lookup_keys[indices] != unique_pairs] = -1
            link_offsets = offsets_of(_byte_lengths(chunk["path"]))
            sums = [
                np.diff(offsets_of(column[indices][codes])[link_offsets])
                for column in lookup_values
            ]
            yield pa.StructArray.from_arrays(sums, _SCORE_COLUMNS)

    scores = F.arrow_udf(score, "n_best bigint, count_sum bigint")(
        *(f"row.{name}" for name in _LINK_COLUMNS)
    )
    return rows.select("row", scores.alias("scores")).select("row", "scores.*")


def _score_with_join(rows: DataFrame, pair_counts: DataFrame) -> DataFrame:
    def count_pairs_per_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            row_ids = np.repeat(
                chunk["row_id"].to_numpy(), _byte_lengths(chunk["path"])
            )
            links = pa.table({"row_id": row_ids, "pair": _pack_id_pairs(chunk)})
            yield from links.group_by(links.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    rows_with_ids = stage(
        rows.withColumn("row_id", F.monotonically_increasing_id()), "alignments", "zstd"
    )
    row_links = rows_with_ids.select(
        "row_id", *(f"row.{name}" for name in _LINK_COLUMNS)
    )
    pairs = row_links.mapInArrow(
        count_pairs_per_row, "row_id bigint, pair bigint, count_all bigint"
    )
    sums = F.expr("sum(if(is_best, count_all, 0)) AS n_best"), F.expr(
        "sum(count_all * n_links) AS count_sum"
    )
    return rows_with_ids.join(
        look_up(pairs, pair_counts, "pair", "row_id").groupBy("row_id").agg(*sums),
        "row_id",
        "left",
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[span]
        for batch in batches
        for span in iter_chunk_slices(_byte_lengths(batch["path"]), _LINKS_PER_CHUNK)
    )


def _pack_id_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Pack each link's two token IDs into one int64, with the A ID in the upper 32 bits."""
    path = binary_to_numpy(batch["path"], np.uint8)
    a_ids, b_ids = (
        binary_to_numpy(batch[name], TOKEN_ID_DTYPE)[
            offsets_of(path & end_flag > 0)[:-1]
        ]
        for name, end_flag in (("a_ids", A_ENDS), ("b_ids", B_ENDS))
    )
    return a_ids.astype(np.int64) << 32 | b_ids


def _build_id_strings(vocab_size: int) -> pa.Array:
    """Return four decimal strings per ID, one per delimiter: mid-list, end of A IDs, end of B IDs and end of text."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in (*",|;", "")
        ],
        pa.large_binary(),
    )


def _format_groups(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    links: Overlaps,
    group_offsets: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    last_links = np.flatnonzero(np.diff(links.group, append=-1))
    a_bounds, b_bounds = (
        np.append(0, token_indices[last_links] + 1)
        for token_indices in (links.a, links.b)
    )
    bounds = a_bounds + b_bounds
    codes = np.empty(bounds[-1], np.uint32)
    codes[np.arange(len(a_ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = (
        4 * a_ids
    )
    codes[np.arange(len(b_ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = (
        4 * b_ids
    )
    codes[a_bounds[1:] + b_bounds[:-1] - 1] |= 1
    codes[bounds[1:] - 1] |= 2
    codes[bounds[group_offsets[group_offsets > 0]] - 1] |= 3
    return concat_segments(id_strings, codes, bounds[group_offsets])


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy()
