"""Document quality scoring with a small byte-level convolutional network.

Each document is split into overlapping chunks. A chunk's byte embeddings pass through a convolution, max pooling and
a hidden layer. The hidden activations are averaged over all chunks to produce one probability per document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fixledger.functions.expressions import ColumnOrName
from fixledger.llm.batches import (
    get_bytes_and_offsets,
    apply_text_kernel,
    concat_ranges,
)
from fixledger.llm.training import Adam, sample_texts

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
EMBEDDING_SIZE = 8
FILTER_BYTES = 6
FILTERS = 32
HIDDEN_UNITS = 16
_PADDING_ID = 256
# Small enough for the filter activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 12
_TEXTS_PER_LABEL_AND_STEP = 8


class QualityModel(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train_quality_model(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    rows_per_label: int = 1000,
    bytes_per_label: int = 4 << 20,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of the rows labelled 1 (good) or 0, limited by ``rows_per_label`` and ``bytes_per_label``.

    Both classes are weighted equally, and other labels are ignored. The id is used only for sampling. With no negative
    examples the model accepts everything, and with only negative examples it rejects everything.
    """
    valid_df = labelled.filter(col(label).isin(0, 1)).withColumn(
        label, col(label).cast("int")
    )
    sample = sample_texts(
        valid_df, doc_id, label, text, rows_per_label, bytes_per_label
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("position", "ascending")])
    texts = sample["data"].combine_chunks()
    is_good = sample["label"].to_numpy() == "1"

    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if is_good.all() or not is_good.any():
        return model._replace(
            output=0 * model.output,
            output_bias=np.float32([20 if is_good.all() else -20]),
        )
    optimiser = Adam(model, 0.01, steps)
    for _ in range(steps):
        class_rows = [
            rng.choice(np.flatnonzero(is_good == y), _TEXTS_PER_LABEL_AND_STEP)
            for y in (False, True)
        ]
        batch_rows = np.concatenate(class_rows)
        optimiser.step(
            _compute_gradients(model, texts.take(batch_rows), is_good[batch_rows])
        )
    return model


def quality_score(model: QualityModel, text: ColumnOrName = "text") -> Column:
    """Return the probability that the full text is good. Null and empty texts are scored as one chunk of padding."""

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks, counts = _chunk_texts(texts)
        return pa.array(
            _predict_probabilities(model, _conv_max_pool(model, chunks)[0], counts)[0]
        )

    return apply_text_kernel(score_batch, "double", text)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. A row's score depends only on its own text."""
    return docs.filter(quality_score(model, text) >= threshold)


def _init_model(rng: np.random.Generator) -> QualityModel:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    return QualityModel(
        embedding=sample_normal(0.5, _PADDING_ID + 1, EMBEDDING_SIZE),
        filters=sample_normal(0.1, FILTERS, FILTER_BYTES * EMBEDDING_SIZE),
        hidden=sample_normal(FILTERS**-0.5, FILTERS, HIDDEN_UNITS),
        hidden_bias=sample_normal(0, HIDDEN_UNITS),
        output=sample_normal(HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        output_bias=sample_normal(0, 1),
    )


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and the chunk count per text. Each text's last chunk is aligned to its end."""
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    starts = offsets[:-1].repeat(counts) + np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_starts.repeat(counts)
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= sizes.repeat(counts)[:, None]] = _PADDING_ID
    return chunks, counts


def _conv_max_pool(
    model: QualityModel, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convolve and max-pool each chunk, returning each filter's maximum activation and its position."""
    pooled = np.empty((len(chunks), FILTERS), np.float32)
    positions = np.empty((len(chunks), FILTERS), np.intp)
    embedded = np.empty((_CHUNKS_PER_BATCH, CHUNK_BYTES, EMBEDDING_SIZE), np.float32)
    windows = sliding_window_view(
        embedded.reshape(_CHUNKS_PER_BATCH, -1), model.filters.shape[1], axis=1
    )
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = slice(start, start + _CHUNKS_PER_BATCH)
        batch_size = min(_CHUNKS_PER_BATCH, len(chunks) - start)
        model.embedding.take(
            chunks[batch], axis=0, out=embedded[:batch_size], mode="clip"
        )
        activations = model.filters @ np.ascontiguousarray(
            windows[:batch_size, ::EMBEDDING_SIZE]
        ).transpose(0, 2, 1)
        positions[batch] = activations.argmax(axis=2)
        pooled[batch] = np.take_along_axis(
            activations, positions[batch, :, None], axis=2
        )[..., 0]
    return pooled, positions


def _predict_probabilities(
    model: QualityModel, pooled: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability for each text and the hidden activations for each chunk."""
    hidden = np.tanh(pooled @ model.hidden + model.hidden_bias)
    logits = (
        np.add.reduceat(
            hidden @ model.output, counts.cumsum() - counts, dtype=np.float64
        )
        / counts
    )
    return 1 / (1 + np.exp(-logits - model.output_bias)), hidden


def _compute_gradients(
    model: QualityModel, texts: pa.Array, is_good: np.ndarray
) -> QualityModel:
    """Backpropagate the mean cross-entropy loss. Gradients flow only through the windows selected by max pooling."""
    chunks, counts = _chunk_texts(texts)
    pooled, positions = _conv_max_pool(model, chunks)
    probabilities, hidden = _predict_probabilities(model, pooled, counts)

    grad_logits = (
        ((probabilities - is_good) / counts / len(texts))
        .repeat(counts)
        .astype(np.float32)
    )
    grad_hidden = np.outer(grad_logits, model.output) * (1 - hidden**2)
    grad_pooled = grad_hidden @ model.hidden.T

    windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        np.arange(len(chunks))[:, None], positions
    ]
    taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES)
    n_vocab = len(model.embedding)
    grad_taps = np.bincount(
        (taps * n_vocab + windows).ravel(),
        grad_pooled.repeat(FILTER_BYTES),
        taps.size * n_vocab,
    )
    grad_taps = grad_taps.reshape(taps.size, n_vocab)
    return QualityModel(
        embedding=grad_taps.T @ model.filters.reshape(taps.size, EMBEDDING_SIZE),
        filters=(grad_taps @ model.embedding).reshape(FILTERS, -1),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ hidden,
        output_bias=grad_logits.sum(keepdims=True),
    )
