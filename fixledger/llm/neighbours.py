"""Maximum inner product search over binary-quantised vectors (RaBitQ; Gao and Long, 2024).

Each vector is centred, randomly rotated and quantised to its sign bits. The bits and a scale factor give an unbiased
estimate of any inner product, and a second scalar bounds the error. A vector is reranked with its exact score only if
its upper bound reaches the query's current top-k threshold.

Codes stay packed: each query has a lookup table of partial sums for every value of every code byte, so an estimate
takes one lookup per byte. The index is never shuffled. Queries are broadcast to it in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    isnotnull,
    pmod,
    row_number,
    size,
    xxhash64,
)

from fixledger.llm.batches import get_bytes_and_offsets, struct_array
from fixledger.llm.frames import stage, with_struct_fields

_VALUES_AT_ONCE = 1 << 20
_VALUES_IN_CACHE = 1 << 15
# Query blocks are broadcast, so limit each to roughly this many vector components (32 MB).
_BLOCK_VALUES = 1 << 22
_QUERY_BATCH_SIZE = 64
_BYTE_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)


class VectorIndex(NamedTuple):
    """A RaBitQ index. ``entries`` has ``vec_id``, ``vector``, the packed ``code``, ``scale`` and ``error``."""

    entries: DataFrame
    centre: np.ndarray
    rotation: np.ndarray


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 256,
    sample_rows: int = 2048,
    seed: int = 0,
) -> VectorIndex:
    """Index the vectors that pass ``filter_valid_vectors``, using one bit per dimension and at least ``min_bits``.

    Only the centre is estimated from a sample, which has at most ``sample_rows`` vectors.
    """
    valid_df = stage(filter_valid_vectors(vectors, vec_id, vector), "vectors")
    dimensions = valid_df.agg(F.max(size("vector"))).first()[0] or 1
    sample = (
        valid_df.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centre = (
        np.median(_to_matrix(sample, dimensions), axis=0)
        if len(sample)
        else np.zeros(dimensions)
    )
    n_bits = 64 * math.ceil(max(min_bits, dimensions) / 64)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimensions))
    ).Q.T

    def encode(rows: pa.Array) -> pa.Array:
        batch_size = max(1, _VALUES_AT_ONCE // n_bits)
        batches = (
            _to_matrix(rows[i : i + batch_size], dimensions) - centre
            for i in range(0, len(rows), batch_size)
        )
        return pa.concat_arrays([_encode(residuals, rotation) for residuals in batches])

    codes = arrow_udf(encode, "code binary, scale double, error double")("vector")
    return VectorIndex(
        stage(with_struct_fields(valid_df, codes), "index"), centre, rotation
    )


def nearest(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    confidence: float = 2.5,
    block_rows: int = 65536,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each query that passes ``filter_valid_vectors``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id, and
    the entry with the query's own id is excluded. ``confidence`` is the width of the error bound in standard
    deviations: at 2.5, a borderline neighbour is missed less than 1% of the time. The index is scanned once per
    block of about ``block_rows`` queries. Blocks are smaller for high-dimensional vectors or a large ``k``.
    """
    valid_queries = stage(filter_valid_vectors(queries, vec_id, vector), "queries")
    entries, centre, rotation = index
    n_blocks = max(
        1,
        math.ceil(
            valid_queries.count() / min(block_rows, _BLOCK_VALUES / max(len(centre), k))
        ),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

    def search_block(block_id: int) -> DataFrame:
        rows = valid_queries.filter(
            pmod(xxhash64("vec_id"), n_blocks) == block_id
        ).toArrow()
        matrix = _to_matrix(rows["vector"].combine_chunks(), len(centre))
        broadcast_queries = entries.sparkSession.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(), matrix)
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _search_partition(
                batches, *broadcast_queries.value, centre, rotation, k, confidence
            )

        candidates = entries.mapInArrow(
            search, "query_id long, vec_id long, score double"
        )
        ranked = candidates.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        top_k = stage(ranked.filter(col("rank") <= k), "neighbours")
        broadcast_queries.destroy()
        return top_k

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def filter_valid_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for search, dropping all other columns.

    Null ids are filtered out, as are vectors that are null, empty, all zero or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are treated as
    zero-padded.
    """
    df = vectors.select(
        col(vec_id).cast("long").alias("vec_id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a list array to a float64 matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _encode(residuals: np.ndarray, rotation: np.ndarray) -> pa.Array:
    rotated = residuals @ rotation
    n_bits = rotation.shape[1]
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scales = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(rotated)), where=l1_norms > 0
    )
    errors = np.sqrt(np.maximum(n_bits * scales**2 - squared_norms, 0) / (n_bits - 1))
    codes = pa.array(
        [row.tobytes() for row in np.packbits(rotated > 0, axis=1)], pa.binary()
    )
    return struct_array(code=codes, scale=scales, error=errors)


class _IndexEntries(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    # Transposed codes: one row per byte position, one column per entry.
    code_bytes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    centre: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries within one partition of the index."""
    query_slices = [
        slice(i, i + _QUERY_BATCH_SIZE)
        for i in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    searches = [
        _TopKSearch(query_ids[query_slice], queries[query_slice], k)
        for query_slice in query_slices
    ]
    for batch in batches:
        codes = (
            get_bytes_and_offsets(batch["code"])[0]
            .reshape(len(batch), -1)
            .T.astype(np.intp, order="C")
        )
        factors = batch["scale"].to_numpy(), confidence * batch["error"].to_numpy()
        entries = _IndexEntries(
            batch["vec_id"].to_numpy(),
            _to_matrix(batch["vector"], len(centre)),
            codes,
            *factors,
        )
        for search in searches:
            search.visit(entries, centre, rotation)
    yield from (search.found() for search in searches)


class _TopKSearch:
    """Running top-k results for a batch of queries. Each query's k-th best score is its pruning threshold."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def visit(
        self, entries: _IndexEntries, centre: np.ndarray, rotation: np.ndarray
    ) -> None:
        """Rerank the best candidates first to raise the thresholds, then rerank any others that still reach them."""
        norms = np.maximum(np.linalg.norm(self.queries, axis=1), np.finfo(float).tiny)
        max_scale = entries.scales.max() or 1.0
        bounds = _score_upper_bounds(
            self.queries / norms[:, None] @ rotation, entries, max_scale
        )

        def get_thresholds() -> np.ndarray:
            return (
                (self.scores[:, -1] - self.queries @ centre) / norms / max_scale - 1e-6
            ).astype(np.float32)

        # The smallest of the group maxima is a cutoff that at least n_groups entries are guaranteed to reach.
        n_groups = min(self.k + 1, len(bounds))
        cutoffs = (
            bounds[: len(bounds) // n_groups * n_groups]
            .reshape(-1, n_groups, len(norms))
            .max(axis=0)
            .min(axis=0)
        )
        in_first_pass = bounds >= np.maximum(cutoffs, get_thresholds())
        self._rerank(entries, in_first_pass)
        self._rerank(entries, (bounds >= get_thresholds()) & ~in_first_pass)

    def found(self) -> pa.RecordBatch:
        """Return the current top-k entries for each query."""
        rows, ranks = np.nonzero(self.scores > -np.inf)
        columns = self.query_ids[rows], self.ids[rows, ranks], self.scores[rows, ranks]
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    def _rerank(self, entries: _IndexEntries, is_candidate: np.ndarray) -> None:
        columns, rows = np.divmod(np.flatnonzero(is_candidate), len(self.queries))
        scores = _inner_products(self.queries, entries.vectors, rows, columns)
        qualifies = (scores >= self.scores[rows, -1]) & (
            entries.ids[columns] != self.query_ids[rows]
        )
        rows = np.append(np.arange(len(self.queries)).repeat(self.k), rows[qualifies])
        ids = np.append(self.ids, entries.ids[columns[qualifies]])
        scores = np.append(self.scores, scores[qualifies])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], np.arange(len(self.queries)))[:, None]
            + np.arange(self.k)
        ]
        self.ids, self.scores = ids[top_k], scores[top_k]


def _score_upper_bounds(
    queries: np.ndarray, entries: _IndexEntries, max_scale: float
) -> np.ndarray:
    """Compute an upper bound on the inner product of each (entry, query) pair, in units of ``max_scale``.

    ``queries`` must already be normalised to unit length and rotated.
    """
    # A signed sum of a unit vector's n components is at most sqrt(n), so this quantisation step keeps it within int16.
    step = math.sqrt(queries.shape[1]) / 30_000
    tables = np.rint(
        _BYTE_SIGNS @ (queries.T / step).astype(np.float32).reshape(-1, 8, len(queries))
    ).astype(np.int16)
    sums, lookup_buffer = np.zeros((2, len(entries.ids), len(queries)), np.int16)
    for table, byte_values in zip(tables, entries.code_bytes):
        sums += table.take(byte_values, axis=0, out=lookup_buffer, mode="clip")
    bounds = sums * (entries.scales / max_scale * step).astype(np.float32)[:, None]
    bounds += (entries.errors / max_scale).astype(np.float32)[:, None]
    return bounds


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    step = max(1, _VALUES_IN_CACHE // vectors.shape[1])
    for i in range(0, len(rows), step):
        scores[i : i + step] = np.einsum(
            "ij,ij->i", queries[rows[i : i + step]], vectors[columns[i : i + step]]
        )
    return scores
