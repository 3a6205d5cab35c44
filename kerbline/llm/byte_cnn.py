"""A small byte-level CNN for binary text classification.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution, max
pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of its mean chunk
logit, so scores are comparable across text lengths.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbline.functions.vectors import parent_indices, register_pickle_by_value
from kerbline.llm.arrays import concat_ranges

register_pickle_by_value(__name__)

Weights = dict[str, np.ndarray]

EMBEDDING = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN = 32
CHUNK_BYTES = 67
# Adjacent chunks overlap just enough for every filter window to fit entirely within one chunk.
STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1

_PADDING = 256
_CHUNKS_PER_BATCH = 96
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 48, 4
_LEARNING_RATE = 0.015


class Chunks:
    """Overlapping chunks of texts. A text's last chunk is aligned to its end; a short text is padded to one chunk."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.array([len(text) for text in texts], np.int64)
        padded_lengths = np.maximum(lengths, CHUNK_BYTES)
        text_starts = padded_lengths.cumsum() - padded_lengths
        byte_ids = np.frombuffer(
            b"".join(text.ljust(CHUNK_BYTES) for text in texts), np.uint8
        ).astype(np.uint16)
        byte_ids[concat_ranges(text_starts + lengths, padded_lengths - lengths)] = (
            _PADDING
        )
        self._windows = sliding_window_view(byte_ids, CHUNK_BYTES)

        self.counts = -((CHUNK_BYTES - padded_lengths) // STRIDE) + 1
        self.firsts = self.counts.cumsum() - self.counts
        text_idx = parent_indices(self.counts)
        offsets = (np.arange(len(text_idx)) - self.firsts[text_idx]) * STRIDE
        self.starts = text_starts[text_idx] + np.minimum(
            offsets, padded_lengths[text_idx] - CHUNK_BYTES
        )

    def __getitem__(self, indices: np.ndarray | slice) -> np.ndarray:
        return self._windows[self.starts[indices]]


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights of an untrained network that predicts 0.5 for every text."""
    patch_size = FILTER_WIDTH * EMBEDDING
    weights = {
        "embedding": rng.normal(size=(_PADDING + 1, EMBEDDING)),
        "filters": rng.normal(size=(patch_size, FILTERS)) / patch_size**0.5,
        "filter_bias": np.full(FILTERS, -2.0),
        "hidden": rng.normal(size=(FILTERS, HIDDEN)) / FILTERS**0.5,
        "hidden_bias": np.zeros(HIDDEN),
        "output": np.zeros(HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_proba(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text, without truncation. Requires at least one text."""
    chunks = Chunks(texts)
    logits = np.empty(len(chunks.starts))
    for start in range(0, len(logits), _CHUNKS_PER_BATCH):
        # A fixed batch shape keeps floating-point rounding consistent, so equal texts score the same in any batch.
        batch_idx = np.minimum(start + np.arange(_CHUNKS_PER_BATCH), len(logits) - 1)
        _, activations = _convolve(weights, chunks[batch_idx])
        _, logits[batch_idx] = _forward_head(
            weights, activations.max(axis=0) + weights["filter_bias"]
        )
    return _sigmoid(np.add.reduceat(logits, chunks.firsts) / chunks.counts)


def train(texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Minimise the log loss with Adam. Each step estimates a text's mean logit from uniformly sampled chunks."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not texts:
        return weights
    chunks = Chunks(texts)
    moment1, moment2 = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        text_idx = batch_idx.repeat(_CHUNKS_PER_TEXT)
        byte_ids = chunks[
            chunks.firsts[text_idx] + rng.integers(chunks.counts[text_idx])
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, byte_ids, labels[batch_idx]
        ).items():
            moment1[name] += 0.1 * (grad - moment1[name])
            moment2[name] += 0.01 * (grad**2 - moment2[name])
            weights[name] -= step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
    return weights


def compute_gradients(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss. Each text must have the same number of consecutive chunks."""
    patches, activations = _convolve(weights, byte_ids)
    pooled = activations.max(axis=0) + weights["filter_bias"]
    hidden, logits = _forward_head(weights, pooled)
    errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels

    grad_logits = (errors.repeat(len(byte_ids) // len(labels)) / len(byte_ids)).astype(
        logits.dtype
    )
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights["hidden"].T

    # Max pooling backpropagates only through the patch that produced each filter's maximum.
    argmax_pos = activations.argmax(axis=0)
    chunk_idx = np.arange(len(byte_ids))[:, None]
    argmax_byte_ids = sliding_window_view(byte_ids, FILTER_WIDTH, axis=1)[
        chunk_idx, argmax_pos
    ].ravel()
    grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING
    )
    return {
        "embedding": np.column_stack(
            [
                np.bincount(argmax_byte_ids, grad, _PADDING + 1)
                for grad in grad_embedded.T
            ]
        ),
        "filters": np.einsum("cfp,cf->pf", patches[argmax_pos, chunk_idx], grad_pooled),
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _convolve(weights: Weights, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded patches and their filter activations, both indexed by (position, chunk)."""
    windows = sliding_window_view(byte_ids.T, FILTER_WIDTH, axis=0)
    patches = (
        weights["embedding"].take(windows, axis=0).reshape(STRIDE * len(byte_ids), -1)
    )
    activations = patches @ weights["filters"]
    return patches.reshape(STRIDE, len(byte_ids), -1), activations.reshape(
        STRIDE, len(byte_ids), -1
    )


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    return hidden, (hidden * weights["output"]).sum(axis=1) + weights["output_bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
