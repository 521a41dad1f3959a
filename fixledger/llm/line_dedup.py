"""Corpus-wide deduplication of repeated line sequences, using built-in Spark functions only.

Content-defined chunking splits texts into chunks of a few lines, with boundaries that depend only on nearby lines.
The interior of a long passage is therefore chunked identically wherever it occurs, so a first pass can find duplicate
chunks by grouping. The edges of a passage, and short passages as a whole, share chunks with the surrounding lines. A
second pass finds them as *runs*: sliding windows of the minimum chunk length over the lines left by the first pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName, let, make_struct
from fixledger.llm.frames import with_lookup_fields, digest, split_by_keys, stage
from fixledger.operators.keys import with_group_aggregates

_COUNT_COLUMNS = ("n_removed_chunks", "n_chunk_lines", "n_run_lines", "n_removed_lines")


def remove_repeated_chunks(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 2,
    min_lines: int = 2,
) -> DataFrame:
    """Deduplicate chunks, then remaining runs of ``min_lines`` lines, keeping the first occurrence in the corpus.

    A single repeated line is always kept. Blank lines are excluded from chunks and runs, and are removed only if the
    lines on both sides are. ``n_removed_chunks`` counts the removed chunks, ``n_chunk_lines`` their lines, and
    ``n_run_lines`` the additional lines removed as runs; ``n_removed_lines`` is the total, including blank lines.

    Occurrences are ordered by id (nulls last), then by position; a run that overlaps the first is not a duplicate.
    Chunks and runs are matched by hash and removed only if byte-identical. Texts are searched in full regardless of
    length, and null texts stay null. Rows with the same id and text are treated as one document: they do not count as
    duplicates of each other, and all get the same result.
    """
    _validate_chunk_params(window, min_lines)
    texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    span_hashes = let(
        _line_hashes(_non_blank_lines("text")),
        lambda hashes: _hashed_spans(hashes, window, min_lines),
    )
    hashed_docs = stage(
        texts.select(digest("id", "text").alias("key"), span_hashes.alias("hashes")),
        "chunk-hashes",
    )
    duplicate_chunks = _find_duplicate_spans(
        hashed_docs.select("key", inline("hashes.chunks")), texts, "chunks"
    )
    duplicate_runs = _find_duplicate_spans(
        _uncovered_runs(hashed_docs.join(duplicate_chunks, "key", "left"), min_lines),
        texts,
        "runs",
    )

    def build_result_fields(match: Column) -> Column:
        unchanged = make_struct(**{text: text}, **dict.fromkeys(_COUNT_COLUMNS, lit(0)))
        deduplicated = let(
            split(text, "\n"),
            lambda lines: _remove_line_spans(
                lines, match["chunks"], match["runs"], text
            ),
        )
        return when(match.isNull(), unchanged).otherwise(deduplicated)

    return with_lookup_fields(
        docs,
        digest(doc_id, text),
        duplicate_chunks.join(duplicate_runs, "key", "full"),
        build_result_fields,
    )


def line_chunks(text: ColumnOrName, window: int = 2, min_lines: int = 2) -> Column:
    """Split a text into content-defined chunks that reproduce its non-blank lines when joined with newlines.

    Each line gets a rolling hash over the last ``window`` line hashes, including its own. A chunk starts where
    that hash is lower than on the ``min_lines - 1`` lines to either side. Chunks therefore have at least
    ``min_lines`` lines, unless the whole text is shorter, and ``2 * min_lines - 1`` on average.
    """
    _validate_chunk_params(window, min_lines)

    def split_into_chunks(lines: Column) -> Column:
        spans = let(
            _line_hashes(lines), lambda hashes: _chunk_spans(hashes, window, min_lines)
        )
        chunks = transform(spans, lambda span: _join_lines(lines, _line_numbers(span)))
        return when(size(lines) > 0, chunks).otherwise(lines)

    return let(_non_blank_lines(text), split_into_chunks)


def find_shortened_texts(
    docs: DataFrame,
    original_docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each ``text`` in ``docs`` that had lines removed, with its original (matched by id) as ``uncut``.

    For unchanged texts, only the hashes are shuffled.
    """
    current, original = (
        df.select(col(doc_id).alias("id"), col(text).alias("text"))
        for df in (docs, original_docs)
    )
    current_hashes, original_hashes = (
        df.select("id", xxhash64("text").alias("hash")) for df in (current, original)
    )
    changed_ids = stage(
        current_hashes.join(original_hashes, ["id", "hash"], "left_anti").select(
            col("id").cast("string")
        ),
        "changed",
    )
    versions = current.withColumn("is_uncut", lit(False)).union(
        original.withColumn("is_uncut", lit(True))
    )
    versions, _ = split_by_keys(versions, "key", col("id").cast("string"), changed_ids)
    original_texts = (
        versions.filter("is_uncut").selectExpr("key", "text AS uncut").distinct()
    )
    pairs = (
        versions.filter("NOT is_uncut")
        .select("key", "text")
        .distinct()
        .join(original_texts, "key")
    )
    has_no_added_lines = (
        size(array_except(split("text", "\n"), split("uncut", "\n"))) == 0
    )
    return stage(
        pairs.filter((col("text") != col("uncut")) & has_no_added_lines).drop("key"),
        "cuts",
    )


def _validate_chunk_params(window: int, min_lines: int) -> None:
    if not 1 <= window <= 64 or min_lines < 2:
        raise InputError("window must be from 1 to 64, and min_lines at least 2")


def _find_duplicate_spans(spans: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """Collect spans that duplicate an earlier one into ``name``, per ``key``. Text is read only for repeated hashes."""

    def extract_passages(lines: Column) -> Column:
        return transform(
            name,
            lambda span: span.withField(
                "passage", _join_lines(lines, _line_numbers(span))
            ),
        )

    span_key_cols = ["key", "start"]
    has_duplicates = col("copies") > 1
    span_set = collect_set(struct("start", "end")).alias(name)
    candidate_spans = with_group_aggregates(
        spans, ["hash"], span_key_cols, has_duplicates, copies=count("*")
    )
    candidate_spans = stage(candidate_spans.groupBy("key").agg(span_set), "suspects")

    candidate_docs, _ = split_by_keys(
        texts, "key", digest("id", "text"), candidate_spans.select("key")
    )
    candidate_docs = candidate_docs.join(candidate_spans.hint("shuffle_hash"), "key")
    passages = stage(
        candidate_docs.select(
            "key", "id", inline(let(_non_blank_lines("text"), extract_passages))
        ),
        "passages",
    )

    first_occurrence = F.min(
        make_struct(unnamed=isnull("id"), id="id", key="key", end="end")
    )
    exact_matches = with_group_aggregates(
        passages,
        ["passage"],
        span_key_cols,
        has_duplicates,
        copies=count("*"),
        first=first_occurrence,
    )
    is_after_first = (col("key") != col("first.key")) | (
        col("start") >= col("first.end")
    )
    return stage(
        exact_matches.filter(is_after_first).groupBy("key").agg(span_set), name
    )


def _hashed_spans(hashes: Column, window: int, min_lines: int) -> Column:
    """Return the hashed ``chunks`` and the ``runs`` hashes indexed by last line, or null if there are too few lines."""

    def add_hash(span: Column) -> Column:
        return span.withField(
            "hash", xxhash64(transform(_line_numbers(span), lambda i: hashes[i]))
        )

    chunks = transform(_chunk_spans(hashes, window, min_lines), add_hash)
    return when(
        size(hashes) >= min_lines,
        make_struct(chunks=chunks, runs=_rolling_hashes(hashes, min_lines)),
    )


def _uncovered_runs(hashed_docs: DataFrame, min_lines: int) -> DataFrame:
    """Return the span and hash of each run with at least one line outside the removed ``chunks``."""

    def find_covered_run_ends(removed_indices: Column) -> Column:
        def shift_indices(offset: int) -> Column:
            return transform(removed_indices, lambda i: i + offset)

        return reduce(array_intersect, map(shift_indices, range(min_lines)))

    def build_run(last_index: Column) -> Column:
        return make_struct(
            start=last_index + 1 - min_lines,
            end=last_index + 1,
            hash=col("hashes.runs")[last_index],
        )

    run_ends = sequence(lit(min_lines - 1), size("hashes.runs") - 1)
    uncovered_ends = array_except(
        run_ends, let(_covered_line_numbers(col("chunks")), find_covered_run_ends)
    )
    return hashed_docs.filter(isnotnull("hashes")).select(
        "key", inline(transform(uncovered_ends, build_run))
    )


def _remove_line_spans(
    lines: Column, chunks: Column, runs: Column, text: str
) -> Column:
    """Remove the given spans of non-blank lines and return the remaining ``text`` with the removal counts."""

    def build_result(indices: Column) -> Column:
        positions = indices["places"]
        duplicates = indices["gone"]
        gap_starts = array_intersect(duplicates, transform(duplicates, lambda i: i - 1))
        gaps = flatten(
            transform(gap_starts, lambda i: sequence(positions[i], positions[i + 1]))
        )
        removed = array_union(transform(duplicates, lambda i: positions[i]), gaps)
        n_chunk_lines = size(_covered_line_numbers(chunks))
        counts = (
            coalesce(array_size(chunks), lit(0)),
            n_chunk_lines,
            size(duplicates) - n_chunk_lines,
            size(removed),
        )
        return make_struct(
            **{text: _join_lines(lines, array_except(all_positions, removed))},
            **dict(zip(_COUNT_COLUMNS, counts))
        )

    all_positions = sequence(lit(0), size(lines) - 1)
    non_blank_positions = F.filter(all_positions, lambda i: _is_non_blank(lines[i]))
    return let(
        make_struct(
            places=non_blank_positions,
            gone=array_union(
                _covered_line_numbers(chunks), _covered_line_numbers(runs)
            ),
        ),
        build_result,
    )


def _chunk_spans(hashes: Column, window: int, min_lines: int) -> Column:
    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            neighbours = [
                get(rolling_hashes, i + sign * offset)
                for offset in range(1, min_lines)
                for sign in (-1, 1)
            ]
            is_local_min = i.between(min_lines, size(rolling_hashes) - min_lines) & (
                get(rolling_hashes, i) < least(*neighbours)
            )
            return (i == 0) | (i == size(rolling_hashes)) | is_local_min

        return F.filter(sequence(lit(0), size(rolling_hashes)), is_boundary)

    def to_spans(boundaries: Column) -> Column:
        return transform(
            sequence(lit(1), size(boundaries) - 1),
            lambda i: _span(boundaries[i - 1], boundaries[i]),
        )

    return let(let(_rolling_hashes(hashes, window), find_boundaries), to_spans)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    def hash_window(_: Column, last_index: Column) -> Column:
        terms = [
            _rotate_left(coalesce(get(hashes, last_index - lag), lit(0)), lag)
            for lag in range(window)
        ]
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    return transform(hashes, hash_window)


def _rotate_left(value: Column, n_bits: int) -> Column:
    return shiftleft(value, n_bits).bitwiseOR(shiftrightunsigned(value, 64 - n_bits))


def _line_hashes(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _non_blank_lines(text: ColumnOrName) -> Column:
    return F.filter(split(text, "\n"), _is_non_blank)


def _span(start: Column, end: Column) -> Column:
    """Build a 0-based span of non-blank lines from ``start`` (inclusive) to ``end`` (exclusive)."""
    return make_struct(start=start, end=end)


def _covered_line_numbers(spans: Column) -> Column:
    return coalesce(flatten(transform(spans, _line_numbers)), array())


def _line_numbers(span: Column) -> Column:
    return sequence(span["start"], span["end"] - 1)


def _join_lines(lines: Column, numbers: Column) -> Column:
    return array_join(transform(numbers, lambda i: lines[i]), "\n")
