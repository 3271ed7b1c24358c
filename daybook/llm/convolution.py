"""A convolutional text classifier over hashed word embeddings, trained from random initialization.

Max pooling backpropagates to one window in hundreds, so a randomly initialized network would overfit to whichever
rare words it happened to select. Training therefore starts with soft (log-sum-exp) pooling: every window of a
toxic text receives gradient, and words that recur in such texts come to dominate. The temperature is then annealed
until pooling approximates the max used at inference. Adagrad gives rare words updates as large as common ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from daybook.llm.samples import sigmoid
from daybook.llm.text import offsets_of, iter_chunk_slices

BUCKET_BITS = 20
ROWS_PER_WORD = 4

_EMBEDDING_DIM = 2
# The last embedding row stays zero and is used as padding past the end of a text.
_PADDING_INDEX = 1 << BUCKET_BITS
_WINDOWS_AT_ONCE = 1 << 13
_WORDS_PER_BATCH = 8000
_FIRST_TEMPERATURE, _LAST_TEMPERATURE = 1.0, 0.1
_RARE_SPREAD, _COMMON_SPREAD = 0.02, 1.0
_EMBEDDING_RATE = 0.2
_FILTER_RATE = 0.02
_OUTPUT_RATE = 0.005
_BIAS_RATE = 0.3
# Seeds the Adagrad accumulators; otherwise even a near-zero gradient would produce a full step.
_MIN_GRADIENT = 1e-3
# Small training sets use smaller batches and more epochs to reach these minimum batch and step counts.
_FEWEST_BATCHES, _FEWEST_STEPS = 80, 600


@dataclass(frozen=True)
class Network:
    """Embeddings indexed by hash bucket, filters zero-padded to the maximum width, and a logistic output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def silent(cls, widths: np.ndarray) -> "Network":
        """Create a zero-initialized network with one filter per entry in ``widths``."""
        filter_shape = (len(widths), widths.max(), ROWS_PER_WORD * _EMBEDDING_DIM)
        shapes = (_PADDING_INDEX + 1, _EMBEDDING_DIM), filter_shape, len(widths), ()
        return cls(*(np.zeros(shape, np.float32) for shape in shapes))

    def log_odds(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the uncalibrated logit for each text, given as the hash buckets of its words."""
        return (
            np.array([self._pooled(text) @ self.output for text in texts], float)
            + self.output_bias
        )

    def windows(self, buckets: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of the sliding window starting at each word, at maximum filter width."""
        width = self.filters.shape[1]
        padded = np.concatenate([buckets, _make_padding(width)])
        vectors = self.embeddings.take(padded, axis=0).reshape(len(padded), -1)
        return np.concatenate(
            [vectors[shift : shift + len(buckets)] for shift in range(width)], axis=1
        )

    def _pooled(self, buckets: np.ndarray) -> np.ndarray:
        """Max-pool each filter's activations over a text and apply ReLU."""
        (n_filters, width, _), pooled = self.filters.shape, np.zeros(
            len(self.filters), np.float32
        )
        for start in range(0, len(buckets), _WINDOWS_AT_ONCE):
            windows = self.windows(buckets[start : start + _WINDOWS_AT_ONCE + width])[
                :_WINDOWS_AT_ONCE
            ]
            pooled = np.maximum(
                pooled, (self.filters.reshape(n_filters, -1) @ windows.T).max(axis=1)
            )
        return pooled


@dataclass(frozen=True)
class Batch:
    """A mini-batch of texts, each followed by padding, with word buckets ``rows[places]`` and labels ``marks``."""

    rows: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[np.ndarray], marks: np.ndarray, width: int) -> "Batch":
        buckets = np.concatenate(
            [part for text in texts for part in (text, _make_padding(width))]
        )
        rows, inverse = np.unique(buckets, return_inverse=True)
        offsets = offsets_of([len(text) + width for text in texts])
        return cls(rows, inverse.astype(np.min_scalar_type(len(rows))), offsets, marks)


def fit(
    texts: Sequence[np.ndarray],
    marks: np.ndarray,
    widths: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> Network:
    """Train a network by minimizing cross-entropy with Adagrad over mini-batches of whole texts."""
    network = _init_network(texts, marks, widths, rng)
    lengths = np.array(list(map(len, texts)), int)
    order = rng.permutation(len(texts))
    n_words = min(lengths.sum() // _FEWEST_BATCHES + 1, _WORDS_PER_BATCH)
    groups = (order[span] for span in iter_chunk_slices(lengths[order], n_words))
    batches = [
        Batch.of([texts[i] for i in group], marks[group], widths.max())
        for group in groups
    ]
    if not (epochs and batches):
        return network

    epochs = max(epochs, -(-_FEWEST_STEPS // len(batches)))
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    temperatures = np.interp(
        np.linspace(0, 1, len(batch_order)),
        [0.5, 0.9],
        [_FIRST_TEMPERATURE, _LAST_TEMPERATURE],
    )
    lrs = {
        "filters": _FILTER_RATE * (network.filters != 0),
        "output": _OUTPUT_RATE,
        "output_bias": _BIAS_RATE,
    }
    row_accum = np.full(_PADDING_INDEX + 1, _MIN_GRADIENT**2, np.float32)
    accum = dict.fromkeys(lrs, _MIN_GRADIENT**2)
    for batch, temperature in zip(
        (batches[i] for i in batch_order), temperatures.tolist(), strict=True
    ):
        grads = loss_and_gradient(network, batch, temperature)[1]
        row_accum[batch.rows] += np.square(grads.embeddings).sum(axis=1)
        network.embeddings[batch.rows] -= (
            _EMBEDDING_RATE * grads.embeddings / np.sqrt(row_accum[batch.rows, None])
        )
        for name, lr in lrs.items():
            accum[name] += np.square(getattr(grads, name))
            getattr(network, name)[...] -= (
                lr * getattr(grads, name) / np.sqrt(accum[name])
            )
    return network


def loss_and_gradient(
    network: Network, batch: Batch, temperature: float
) -> tuple[float, Network]:
    """Return summed cross-entropy and gradients under soft pooling. Embedding gradients cover only ``batch.rows``."""
    (n_filters, width, n_inputs), starts, counts = (
        network.filters.shape,
        batch.offsets[:-1],
        np.diff(batch.offsets),
    )
    filters = network.filters.reshape(n_filters, -1)
    windows = network.windows(batch.rows[batch.places])
    activations = filters @ windows.T
    # The first window after a text is all padding and acts as the ReLU floor. Mask the rest: they span the next text.
    activations[:, (batch.offsets[1:, None] - np.arange(1, width)).ravel()] = -np.inf
    maxima = np.maximum.reduceat(activations, starts, axis=1)
    exp_scores = np.exp(
        np.maximum((activations - np.repeat(maxima, counts, axis=1)) / temperature, -30)
    )
    exp_sums = np.add.reduceat(exp_scores, starts, axis=1)
    pooled = maxima + temperature * np.log(exp_sums)
    logits = network.output @ pooled + network.output_bias

    errors = (sigmoid(logits) - batch.marks).astype(activations.dtype)
    conv_grads = exp_scores * np.repeat(
        network.output[:, None] * errors / exp_sums, counts, axis=1
    )
    window_grads = (filters.T @ conv_grads).reshape(width, n_inputs, -1)
    for shift in range(1, width):
        window_grads[0, :, shift:] += window_grads[shift, :, :-shift]
    dim_grads = window_grads[0].reshape(ROWS_PER_WORD, -1, len(windows)).swapaxes(0, 1)
    row_idx = batch.places.T.ravel()
    row_grads = np.column_stack(
        [np.bincount(row_idx, grads.ravel()) for grads in dim_grads]
    )
    row_grads[-1] = 0
    grads = Network(
        row_grads,
        (conv_grads @ windows).reshape(network.filters.shape),
        pooled @ errors,
        errors.sum(),
    )
    return float((np.logaddexp(0, logits) - batch.marks * logits).sum()), grads


def _init_network(
    texts: Sequence[np.ndarray],
    marks: np.ndarray,
    widths: np.ndarray,
    rng: np.random.Generator,
) -> Network:
    """Initialize with positive weights, so all filters treat the same embedding change as evidence for the label.

    Each embedding row's initial scale grows with its document frequency, regardless of labels. Rare words then add no
    noise to long texts, while common words, which may be informative only in phrases, do not start at a saddle point.
    """
    network = Network.silent(widths)
    doc_freq = np.zeros(_PADDING_INDEX, np.float32)
    for text in texts:
        doc_freq[text] += 1
    scales = _RARE_SPREAD + _COMMON_SPREAD * doc_freq[:, None] / max(len(texts), 1)
    network.embeddings[:-1] = (
        rng.random((_PADDING_INDEX, _EMBEDDING_DIM), np.float32) * scales
        - _RARE_SPREAD / 2
    )
    filter_mask = np.arange(widths.max()) < widths[:, None]
    network.filters[:] = (
        rng.random(network.filters.shape) * (filter_mask / widths[:, None])[:, :, None]
    )
    network.output[:] = (0.5 + rng.random(len(widths))) / len(widths)
    # Soft pooling over n zero activations gives log(n), so subtract that offset from the bias.
    pool_offset = (
        _FIRST_TEMPERATURE
        * sum(np.log1p(len(text)) for text in texts)
        / max(len(texts), 1)
    )
    network.output_bias[...] = (
        np.log((marks.sum() + 1) / (len(marks) - marks.sum() + 1)) - pool_offset
    )
    return network


def _make_padding(n_words: int) -> np.ndarray:
    return np.full((n_words, ROWS_PER_WORD), _PADDING_INDEX, np.int32)
