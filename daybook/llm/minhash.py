"""Word shingling, MinHash signatures, and a sequential Bayesian similarity test."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.text import Words, mix64, offsets_of, segment_sums, word_hashes

_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for a given similarity threshold and false negative rate.

    A document is represented by its set of shingles of ``shingle_words`` words, with ASCII letters lowercased.
    A shorter document has a single shingle, and one without words has none. Two documents match if their
    Jaccard similarity is at least ``threshold``. Half of ``miss_probability`` is allocated to banding and
    determines the number of bands; the other half goes to the pruning tests after every ``batch_hashes``
    hashes. This bound applies to a pair exactly at the threshold, and the miss rate falls steeply above it.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self):
        sizes = (self.shingle_words, self.band_hashes, self.batch_hashes)
        if not (
            0 < self.threshold < 1 and 0 < self.miss_probability < 1 and min(sizes) >= 1
        ):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and the sizes be positive"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_hashes))
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_hashes

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.split(pc.ascii_lower(texts))
        windows, offsets = self._windows(words)
        hash_by_code = np.append(word_hashes(words.distinct), np.uint64(0))
        shingles = np.zeros(offsets[-1], np.uint64)
        for codes in windows:
            shingles = mix64(shingles + hash_by_code[codes])
        return _sorted_unique_per_run(shingles, offsets)

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's shingle set size, set fingerprint and MinHash signature (one byte per hash)."""
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        sizes, fingerprints, signatures = [], [], []
        for shingles in self.hashed_sets(texts):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            minima = np.full_like(multipliers, 2**32 - 1)
            for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
                minima = np.minimum(
                    minima,
                    (odd_hashes[start : start + _SHINGLES_PER_CHUNK] * multipliers).min(
                        axis=0
                    ),
                )
            sizes.append(len(shingles))
            fingerprints.append(hashlib.sha256(shingles).digest()[:16])
            signatures.append((minima >> 1).astype(np.uint8).tobytes())
        return [pa.array(sizes), pa.array(fingerprints), pa.array(signatures)]

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert signatures to a byte matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.n_hashes
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return LSH bucket ids of shape (signatures, bands). A bucket id modulo ``n_bands`` is its band index."""
        bands = signatures.reshape(len(signatures), self.n_bands, self.band_hashes)
        keys = np.zeros(bands.shape[:2], np.int64)
        for position in range(self.band_hashes):
            keys = (keys * 256 + bands[:, :, position]) % (2**54 // self.n_bands | 1)
        return keys * self.n_bands + np.arange(self.n_bands)

    def fewest_matches(self) -> dict[int, int]:
        """Map the number of hashes compared so far to the minimum matches a pair needs to avoid pruning.

        Under a uniform prior, ``m`` matches in ``n`` give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above the threshold is the probability of at most ``m`` successes in ``n + 1`` trials at the
        threshold (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing"). Byte collisions can
        only retain a pair, never prune it.
        """
        stops = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        error_budget = self.miss_probability / 2 / len(stops)
        p = self.exact_threshold
        min_matches = {}
        for n in stops:
            pmf = (
                math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < error_budget for posterior in accumulate(pmf)
            )
        return min_matches

    def is_similar(self, n_shared: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        return (n_shared > 0) & (
            n_shared * denominator >= (total_size - n_shared) * numerator
        )

    def linked(
        self, texts: pa.Array, subgroup_offsets: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """For each pair of subgroups, return whether any text in one matches any text in the other.

        ``subgroup_offsets`` splits ``texts`` into contiguous subgroups, and ``pairs`` holds subgroup indices
        with shape (2, n_pairs). The comparison is exact: it uses the words rather than their hashes.
        """
        windows, offsets = self._windows(Words.split(pc.ascii_lower(texts)))
        codes = np.column_stack(windows)
        binary_type = pa.binary(codes.shape[1] * codes.itemsize)
        shingles = pa.Array.from_buffers(
            binary_type, len(codes), [None, pa.py_buffer(codes)]
        ).dictionary_encode()
        sets = _sorted_unique_per_run(shingles.indices.to_numpy(), offsets)
        shingle_ids = np.concatenate(sets)
        sizes = np.array(list(map(len, sets)))
        starts = offsets_of(sizes)
        in_query = np.zeros(len(shingles.dictionary), bool)

        def matches_any(query: int, first: int, end: int) -> bool:
            in_query[sets[query]] = True
            n_shared = segment_sums(
                in_query[shingle_ids[starts[first] : starts[end]]],
                starts[first : end + 1] - starts[first],
            )
            in_query[sets[query]] = False
            return self.is_similar(n_shared, sizes[query] + sizes[first:end]).any()

        spans = np.column_stack([subgroup_offsets[:-1], subgroup_offsets[1:]])
        return np.array(
            [
                any(matches_any(query, *right) for query in range(*left))
                for left, right in spans[pairs.T]
            ]
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _windows(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the word codes at each shingle position (padded with -1 for short texts) and per-text offsets."""
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.shingle_words + 1, 1), 0
        )
        offsets = offsets_of(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            words.offsets[:-1] - offsets[:-1], counts
        )
        return [
            words.ahead(position)[starts] for position in range(self.shingle_words)
        ], offsets


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> np.ndarray:
    """Return the indices of the row pairs that pass every batch of hashes. Later batches skip pruned pairs."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for start, stop in pairwise([0, *min_matches]):
        batch = signatures[:, start:stop]
        matches += np.count_nonzero(batch[left[active]] == batch[right[active]], axis=1)
        passed = matches >= min_matches[stop]
        active, matches = active[passed], matches[passed]
        if not len(active):
            break
    return active


def _sorted_unique_per_run(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct values of each run delimited by ``offsets``."""
    runs = (np.sort(values[start:end]) for start, end in pairwise(offsets))
    return [np.delete(run, np.flatnonzero(run[1:] == run[:-1])) for run in runs]
