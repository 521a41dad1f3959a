"""Removing long byte strings that occur more than once in a corpus, with distributed suffix arrays.

A *window* is a string of the given length at some place of a text. Its *anchor* is the lowest hash among its
shorter substrings, so equal windows have equal anchors, and neighbouring windows mostly do. Texts are cut into
overlapping *pieces* whose windows share an anchor. The distinct pieces of one anchor form a bucket, and the
bucket's suffix array brings its equal windows next to each other, where their bytes are compared.

A bucket never grows beyond a limit. The pieces of a more common anchor are treated as texts again and cut by
longer anchors, in the end by the whole window, whose copies are merely counted. No window is left out.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import let, make_struct
from fixledger.llm.batches import (
    bounded_slices,
    get_bytes_and_offsets,
    list_array,
    apply_text_kernel,
    concat_ranges,
    struct_array,
)
from fixledger.llm.frames import as_bytes, with_lookup_fields, digest, stage
from fixledger.llm.suffix_sort import suffix_arrays
from fixledger.operators.keys import join_lookup, with_group_aggregates

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15
_SORT_BATCH_BYTES = 1 << 20
_PIECES_SCHEMA = "array<struct<start:int,size:int,anchor:long,recurs:boolean>>"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_pieces: int = 64,
) -> DataFrame:
    """Add ``removed_spans`` (the duplicated byte ranges) and ``kept`` (the remaining bytes) for each text.

    A byte is removed if it is covered by a ``length``-byte substring that also starts elsewhere, in any row including
    its own. All occurrences are removed, and duplicate rows match each other. Spans are maximal UTF-8 byte ranges from
    ``start`` (0-based) to ``end`` (exclusive) and may split a character. Null texts are treated as empty, and long
    texts are searched in full. Ids only distribute the work and may be null or duplicated. ``bucket_pieces`` limits
    the size of each suffix array and does not affect the result.
    """
    if length < 2 or bucket_pieces < 1:
        raise InputError("length must be at least 2, and bucket_pieces positive")
    key, data = digest(doc_id, text), as_bytes(text)
    texts = docs.select(
        key.alias("key"), data.alias("data"), lit(1).cast("long").alias("copies")
    )

    def build_result(match: Column) -> Column:
        removed_spans = coalesce(match["spans"], array())
        return make_struct(
            removed_spans=removed_spans,
            kept=let(
                data, lambda content: _bytes_outside_spans(content, removed_spans)
            ),
        )

    return with_lookup_fields(
        docs, key, _repeated_spans(texts, length, bucket_pieces), build_result
    )


def _repeated_spans(texts: DataFrame, length: int, bucket_pieces: int) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows for each ``key`` that has any."""
    locations_by_level, leaf_buckets = [], []
    for anchor_length in sorted({max(1, length // 4), max(1, length * 4 // 5), length}):
        locations = _pieces_with_repeated_anchors(
            texts, length, anchor_length, bucket_pieces
        )
        piece_counts = locations.groupBy("anchor", "crowded", "piece", "data").agg(
            F.sum("copies").alias("copies")
        )
        pieces = stage(
            piece_counts.withColumnRenamed("piece", "key"), "distinct-pieces"
        )
        leaf_buckets.append(
            pieces.filter(~col("crowded")).withColumn(
                "level", lit(len(locations_by_level))
            )
        )
        locations_by_level.append(
            locations.selectExpr("key AS whole", "start AS offset", "piece")
        )
        texts = pieces.filter("crowded").select("key", "data", "copies")
        if texts.count() == 0:
            break

    buckets = reduce(DataFrame.union, leaf_buckets).groupBy("level", "anchor")
    buckets = buckets.agg(
        collect_list(struct("level", "key", "data", "copies")).alias("pieces"),
        F.sum(F.length("data")).alias("size"),
    )
    # Batch similarly sized buckets together, since they need a similar number of vectorized suffix sort steps.
    search = partial(_search_buckets, length=length)
    duplicates = buckets.sortWithinPartitions("size").mapInArrow(
        search, "level int, key binary, start long, end long"
    )
    duplicates = stage(duplicates, "repeats")

    spans = duplicates.drop("level").limit(0)
    for level, locations in reversed(list(enumerate(locations_by_level))):
        piece_spans = _merge_spans(
            spans.union(duplicates.filter(col("level") == level).drop("level"))
        )
        joined = join_lookup(locations, piece_spans, {"key": "piece"}, "inner").select(
            "whole", "offset", inline("spans")
        )
        spans = joined.selectExpr(
            "whole AS key", "offset + start AS start", "offset + end AS end"
        )
    return _merge_spans(spans)


def _pieces_with_repeated_anchors(
    texts: DataFrame, length: int, anchor_length: int, bucket_pieces: int
) -> DataFrame:
    """The place and bytes of each piece whose anchor occurs more than once. No other can hold a repeated window."""
    splits_col = apply_text_kernel(
        partial(_split_into_pieces, length=length, anchor_length=anchor_length),
        _PIECES_SCHEMA,
        "data",
    )
    splits = stage(
        texts.select("key", "copies", splits_col.alias("cuts")), "cuts"
    ).select("key", "copies", inline("cuts"))
    occurrences = F.sum(col("copies") + col("recurs").cast("long"))
    candidates = with_group_aggregates(
        splits,
        ["anchor"],
        ["key", "start"],
        col("occurrences") > 1,
        occurrences=occurrences,
        pieces=count("*"),
    )
    needs_split = (col("pieces") > bucket_pieces) & lit(anchor_length < length)
    candidates_by_key = candidates.groupBy("key").agg(
        sort_array(
            collect_set(struct("start", "size", "anchor", needs_split.alias("crowded")))
        ).alias("cuts")
    )

    def extract_pieces(data: Column) -> Column:
        return transform(
            "cuts",
            lambda piece: piece.withField(
                "data", substring(data, piece["start"] + 1, piece["size"])
            ),
        )

    candidate_texts = texts.join(stage(candidates_by_key, "shared-cuts"), "key")
    locations = candidate_texts.select(
        "key", "copies", inline(let(col("data"), extract_pieces))
    )
    return stage(locations.withColumn("piece", digest("data")).drop("size"), "pieces")


def _split_into_pieces(texts: pa.Array, length: int, anchor_length: int) -> pa.Array:
    """Split texts into pieces of at most ``length`` windows. ``recurs`` means the anchor may repeat in the piece."""
    data, offsets = get_bytes_and_offsets(texts)
    change_points, anchors, recurrences = _find_anchors(data, length, anchor_length)
    boundaries = np.sort(
        np.concatenate([change_points, offsets, np.maximum(offsets - length + 1, 0)])
    )
    text_idx = np.searchsorted(offsets[1:-1], boundaries[:-1], "right")
    window_counts = np.diff(boundaries) * (
        boundaries[:-1] + length <= offsets[text_idx + 1]
    )

    piece_counts = -(-window_counts // length)
    starts = (
        boundaries[:-1].repeat(piece_counts) + concat_ranges(0, piece_counts) * length
    )
    ends = np.minimum(starts + length, boundaries[1:].repeat(piece_counts))
    text_idx = text_idx.repeat(piece_counts)
    pieces = struct_array(
        start=(starts - offsets[text_idx]).astype(np.int32),
        size=(ends - starts + length - 1).astype(np.int32),
        anchor=anchors[np.searchsorted(change_points, starts, "right") - 1],
        recurs=np.searchsorted(recurrences, ends - 1)
        > np.searchsorted(recurrences, starts),
    )
    return list_array(np.bincount(text_idx, minlength=len(texts)), pieces)


def _find_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor change points, their anchors, and the windows whose leading anchor recurs in the next one."""
    powers, inverse_powers = (
        np.full(min(len(data), _WINDOWS_PER_BATCH + length), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    powers *= np.uint64(_HASH_BASE)
    results = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + length]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        minima = hashes = (hashes * inverse_powers[: len(hashes)]).view(np.int64)
        width = 1
        while step := min(width, length - anchor_length + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        unchanged = minima[1:] == minima[:-1]
        changes = np.flatnonzero(np.append(offset == 0, ~unchanged))
        results.append(
            (
                offset + changes,
                minima[changes],
                offset
                + np.flatnonzero(unchanged & (hashes[: len(unchanged)] == minima[1:])),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def _search_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span covered by each run of duplicate windows in each bucket's pieces."""
    for batch in batches:
        bucket_sizes = batch["size"].to_numpy()
        for chunk in bounded_slices(bucket_sizes, _SORT_BATCH_BYTES):
            levels, keys, pieces, copies = batch["pieces"][chunk].flatten().flatten()
            data, offsets = get_bytes_and_offsets(pieces)
            byte_to_piece = np.arange(len(pieces)).repeat(np.diff(offsets))
            suffixes = suffix_arrays(data, bucket_sizes[chunk])
            windows = suffixes[
                suffixes + length <= offsets[byte_to_piece[suffixes] + 1]
            ]

            group_ids = np.append(
                0, _differs_from_previous(data, windows, length).cumsum()
            )
            is_duplicate = np.zeros(len(data) + 1, np.int8)
            is_duplicate[windows + 1] = (
                np.bincount(group_ids, copies.to_numpy()[byte_to_piece[windows]])[
                    group_ids
                ]
                > 1
            )
            starts, ends = np.flatnonzero(np.diff(is_duplicate)).reshape(-1, 2).T
            piece_idx = byte_to_piece[starts]
            span = starts - offsets[piece_idx], ends - offsets[piece_idx] + length - 1
            yield pa.record_batch(
                [levels.take(piece_idx), keys.take(piece_idx), *span],
                ["level", "key", "start", "end"],
            )


def _differs_from_previous(
    data: np.ndarray, windows: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each window after the first differs bytewise from the previous one in ``windows``."""
    chunks = (
        windows[offset : offset + _WINDOWS_PER_BATCH + 1]
        for offset in range(0, len(windows), _WINDOWS_PER_BATCH)
    )
    window_bytes = (sliding_window_view(data, length)[chunk] for chunk in chunks)
    return np.concatenate(
        [(rows[1:] != rows[:-1]).any(axis=1) for rows in window_bytes]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a ``spans`` array per ``key``. Input spans must not be nested."""
    sorted_spans = col("spans")

    def has_gap_before(index: Column) -> Column:
        return coalesce(
            get(sorted_spans, index)["start"] > get(sorted_spans, index - 1)["end"],
            lit(True),
        )

    first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
    last_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))
    merged = zip_with(
        first_spans,
        last_spans,
        lambda first, last: make_struct(start=first["start"], end=last["end"]),
    )
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return spans_by_key.withColumn("spans", merged)


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` that are not covered by ``spans``."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0)).cast("int")
        end = coalesce(get(spans, index)["start"], F.length(data)).cast("int")
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "").cast(
        "binary"
    )
