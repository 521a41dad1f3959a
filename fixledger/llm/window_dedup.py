"""Deduplicate passages against earlier documents using super-k-mer partitioning (Li et al., 2013).

A *window* is a fixed number of consecutive words. Its *minimiser* is the minimum hash of its shorter n-grams, so
identical windows always share a minimiser and adjacent windows usually do. Adjacent windows that share one are
shuffled to its bucket as a single packed string, a *piece* (super-k-mer), rather than individually. Sorting a bucket's
windows by content then groups the duplicates. Hashes are used only for partitioning, never to test window equality.

Skewed buckets are salted. Each sub-bucket is deduplicated locally, and the remaining windows are compared in an
aggregation, which benefits from partial aggregation before its shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fixledger.errors import InputError
from fixledger.functions.expressions import make_struct
from fixledger.llm.batches import (
    bounded_slices,
    list_array,
    apply_text_kernel_with_arg,
    concat_ranges,
    struct_array,
)
from fixledger.llm.frames import as_bytes, with_lookup_fields, stage
from fixledger.llm.words import SLICE_BYTES, TokenizedTexts, split_words
from fixledger.operators.keys import with_group_aggregates

# Caps the broadcast table of salt counts. A corpus with more skewed buckets than this uses larger buckets.
MAX_SALTED_BUCKETS = 1 << 20
# Bucket sizes are estimated from a 1-in-N sample of pieces. Estimates affect partitioning only, never the result.
_PIECES_PER_SAMPLE = 16
_MAX_ID = (1 << 63) - 1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECES_SCHEMA = "bucket int, id long, variant long, start int, packed string"
_MATCHES_SCHEMA = "id long, variant long, start int, end int, undecided string"
_CLEANED_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>, kept string"


@dataclass(frozen=True)
class PartitionConfig:
    """Tuning options for partitioning windows. These do not affect the result.

    Buckets larger than about ``bucket_pieces`` are salted. Pieces are three times the size of the text, so the
    shuffle is split into several ``passes``, each of which scans the corpus and processes a shard of the buckets.
    """

    minimiser_words: int = 4
    bucket_pieces: int = 512
    passes: int = 2


def remove_duplicate_windows(
    docs: DataFrame,
    window: int = 13,
    doc_id: str = "doc_id",
    text: str = "text",
    partitioning: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller integer id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal 0-based word ranges, ``start`` to exclusive ``end``)
    and ``kept`` (the remaining words joined by single spaces). Words are split on ASCII whitespace and compared
    bytewise against the original input, not the deduplicated output. Null and empty texts have no words, and long
    texts are not truncated. Rows with the same id, identical or not, are never deduplicated against each other.
    A null id is treated as the maximum long value.
    """
    if (
        min(
            window,
            partitioning.minimiser_words,
            partitioning.bucket_pieces,
            partitioning.passes,
        )
        < 1
    ):
        raise InputError(f"window and all of {partitioning} must be positive")
    join_key = make_struct(
        id=coalesce(col(doc_id).cast("long"), lit(_MAX_ID)),
        variant=xxhash64(as_bytes(text)),
    )
    texts = docs.select(join_key.alias("key"), as_bytes(text).alias("data")).select(
        "key.*", "data"
    )
    spans = _find_duplicate_spans(texts, window, partitioning).groupBy(
        struct("id", "variant").alias("key")
    )

    def clean_text(matched: Column) -> Column:
        return apply_text_kernel_with_arg(
            _remove_spans,
            _CLEANED_SCHEMA,
            text,
            coalesce(matched["spans"], array()),
            SLICE_BYTES,
        )

    return with_lookup_fields(
        docs,
        join_key,
        spans.agg(collect_set(struct("start", "end")).alias("spans")),
        clean_text,
    )


def split_into_pieces(
    words: TokenizedTexts, window: int, minimiser_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's first word index, window count and bucket. A piece has at most ``window`` windows."""
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    if not len(starts):
        return starts, starts, starts.astype(np.int32)
    minimisers = _minimisers(words, window, min(minimiser_words, window))[starts]
    piece_offsets = np.flatnonzero(
        np.append(
            True,
            (minimisers[1:] != minimisers[:-1]) | (concat_ranges(0, counts)[1:] == 0),
        )
    )
    # Cap pieces at ``window`` windows. Only periodic text keeps the same minimiser for longer.
    piece_offsets = np.flatnonzero(
        concat_ranges(0, np.diff(piece_offsets, append=len(starts))) % window == 0
    )
    return (
        starts[piece_offsets],
        np.diff(piece_offsets, append=len(starts)),
        minimisers[piece_offsets].astype(np.int32),
    )


def _minimisers(words: TokenizedTexts, window: int, width: int) -> np.ndarray:
    """Return the minimum hash of the ``width``-word n-grams in each sliding window of ``window`` words."""
    vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = word_hashes = np.fromiter(
        map(xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.ids]
    for step in range(1, width):
        hashes = hashes[:-1] * _HASH_BASE + word_hashes[step:]
    n_covered = 1
    while step := min(n_covered, window - width + 1 - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_duplicate_spans(
    texts: DataFrame, window: int, partitioning: PartitionConfig
) -> DataFrame:
    """Return possibly overlapping word spans covering all windows that also occur under a smaller id."""
    salts_df = broadcast(_salts(texts, window, partitioning))
    salt = pmod(xxhash64("id", "variant", "start", spark_partition_id()), "salts")

    def run_pass(share: int) -> DataFrame:
        pieces_df = texts.mapInArrow(
            partial(
                _pack_pieces, window=window, partitioning=partitioning, share=share
            ),
            _PIECES_SCHEMA,
        )
        salted_df = pieces_df.join(salts_df, "bucket", "left").withColumn(
            "bucket", xxhash64("bucket", salt)
        )
        sorted_df = salted_df.repartition("bucket").sortWithinPartitions("bucket")
        return stage(
            sorted_df.mapInArrow(
                partial(_search_buckets, window=window), _MATCHES_SCHEMA
            ),
            "window-verdicts",
        )

    matches_df = reduce(DataFrame.union, map(run_pass, range(partitioning.passes)))
    unresolved_df = matches_df.filter(isnotnull("undecided"))
    is_shared = col("first") < col("last")
    id_aggs = {"first": F.min("id"), "last": F.max("id")}
    global_duplicates_df = with_group_aggregates(
        unresolved_df, ["undecided"], ["id", "start"], is_shared, **id_aggs
    ).filter("id > first")
    local_duplicates_df = matches_df.filter(isnull("undecided")).drop("undecided")
    return local_duplicates_df.union(
        global_duplicates_df.select(local_duplicates_df.columns)
    )


def _salts(texts: DataFrame, window: int, partitioning: PartitionConfig) -> DataFrame:
    """Return the number of ``salts`` for each skewed ``bucket``, in at most ``MAX_SALTED_BUCKETS`` rows."""

    def sample_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in _slice_batches(batches):
            *_, buckets = split_into_pieces(
                split_words(batch["data"]), window, partitioning.minimiser_words
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[
                        rng.integers(_PIECES_PER_SAMPLE, size=len(buckets)) == 0
                    ]
                }
            )

    sizes_df = (
        texts.select("data")
        .mapInArrow(sample_buckets, "bucket int")
        .groupBy("bucket")
        .count()
    )
    load_factor = col("count") * _PIECES_PER_SAMPLE / partitioning.bucket_pieces
    skewed_df = stage(
        sizes_df.filter(load_factor > 1).select(
            "bucket", ceil(log2(load_factor)).alias("halvings")
        ),
        "crowded",
    )
    histogram = dict(skewed_df.groupBy("halvings").count().collect())
    dropped_bits = 0
    while (
        sum(count for bits, count in histogram.items() if bits > dropped_bits)
        > MAX_SALTED_BUCKETS
    ):
        dropped_bits += 1
    salt_bits = col("halvings") - dropped_bits
    return skewed_df.filter(salt_bits > 0).select(
        "bucket", F.pow(lit(2), salt_bits).cast("long").alias("salts")
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["data"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def _pack_pieces(
    batches: Iterator[pa.RecordBatch],
    window: int,
    partitioning: PartitionConfig,
    share: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the packed pieces whose buckets are assigned to pass number ``share``."""
    for batch in _slice_batches(batches):
        words = split_words(batch["data"])
        starts, window_counts, buckets = split_into_pieces(
            words, window, partitioning.minimiser_words
        )
        in_pass = buckets % partitioning.passes == share
        starts, sizes, row_idx = (
            starts[in_pass],
            window_counts[in_pass] + window - 1,
            words.owners()[starts[in_pass]],
        )
        yield pa.record_batch(
            {
                "bucket": buckets[in_pass],
                "id": batch["id"].take(row_idx),
                "variant": batch["variant"].take(row_idx),
                "start": (starts - words.offsets[row_idx]).astype(np.int32),
                "packed": words.joined(concat_ranges(starts, sizes), sizes),
            }
        )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in pieces sorted by bucket. Buffer each batch's last bucket, as it may continue in the next."""
    buffered = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield _find_duplicate_windows(
                pa.concat_batches([*buffered, batch[:last_bucket_start]]), window
            )
            buffered = []
        buffered.append(batch[last_bucket_start:])
    if buffered:
        yield _find_duplicate_windows(pa.concat_batches(buffered), window)


def _find_duplicate_windows(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return a span for each run of duplicate windows. ``pieces`` must contain complete buckets.

    The remaining windows of salted buckets are returned with their text in ``undecided`` for global comparison.
    """
    words = split_words(pieces["packed"])
    window_counts = np.diff(words.offsets) - window + 1
    piece_idx = np.arange(len(pieces)).repeat(window_counts)
    positions = concat_ranges(0, window_counts)
    starts = words.offsets[piece_idx] + positions
    is_duplicate = _has_earlier_copy(
        sliding_window_view(words.ids, window)[starts],
        pieces["id"].to_numpy()[piece_idx],
    )

    run_continues = np.append(
        is_duplicate[:-1] & is_duplicate[1:] & (positions[1:] > 0), False
    )
    unresolved_idx = np.flatnonzero(
        ~is_duplicate
        & pieces["salts"].is_valid().to_numpy(zero_copy_only=False)[piece_idx]
    )
    first_idx = np.append(
        unresolved_idx, np.flatnonzero(is_duplicate & ~np.roll(run_continues, 1))
    )
    last_idx = np.append(unresolved_idx, np.flatnonzero(is_duplicate & ~run_continues))
    sizes = np.full(len(unresolved_idx), window)
    unresolved_texts = words.joined(concat_ranges(starts[unresolved_idx], sizes), sizes)
    piece_starts = pieces["start"].to_numpy()[piece_idx[first_idx]]
    return pa.record_batch(
        {
            "id": pieces["id"].take(piece_idx[first_idx]),
            "variant": pieces["variant"].take(piece_idx[first_idx]),
            "start": (piece_starts + positions[first_idx]).astype(np.int32),
            "end": (piece_starts + positions[last_idx] + window).astype(np.int32),
            "undecided": pa.concat_arrays(
                [
                    unresolved_texts,
                    pa.nulls(len(first_idx) - len(unresolved_idx), pa.string()),
                ]
            ),
        }
    )


def _has_earlier_copy(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows (rows of word ids) that have a duplicate with a smaller document id."""
    keys = windows.view(f"S{windows.shape[1] * windows.itemsize}").ravel()
    order = keys.argsort()
    keys, ids = keys[order], ids[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_duplicate = np.empty(len(ids), bool)
    is_duplicate[order] = ids > np.minimum.reduceat(ids, group_starts).repeat(
        np.diff(group_starts, append=len(ids))
    )
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    text_offsets = words.offsets[:-1].repeat(spans.value_lengths().to_numpy())
    is_removed = words.covered(
        *(text_offsets + bounds.to_numpy() for bounds in spans.flatten().flatten())
    )

    removed_idx = np.flatnonzero(is_removed)
    text_idx = words.owners()[removed_idx]
    # Adding the text index creates a gap between consecutive texts, so spans never merge across them.
    run_starts = np.flatnonzero(np.diff(removed_idx + text_idx, prepend=-2) > 1)
    starts = removed_idx[run_starts] - words.offsets[text_idx[run_starts]]
    merged_spans = struct_array(
        start=starts, end=starts + np.diff(run_starts, append=len(removed_idx))
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(text_idx, minlength=len(texts)),
        removed_spans=list_array(
            np.bincount(text_idx[run_starts], minlength=len(texts)), merged_spans
        ),
        kept=words.without(is_removed),
    )
