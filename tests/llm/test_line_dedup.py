from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, transform
from xxhash import xxh64_intdigest

from fixledger.llm import line_dedup
from fixledger.llm.line_dedup import (
    find_shortened_texts,
    line_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpus import make_documents_df, generate_lines
from tests.support import assert_same_rows, collect_rows

PASSAGE = generate_lines(99, 30)
ROWS = [
    *(
        (
            doc_id,
            f"{generate_lines(doc_id, doc_id + 1)}\n{PASSAGE}\n{generate_lines(50 + doc_id, 3)}",
        )
        for doc_id in range(6)
    ),
    (10, generate_lines(10, 12)),
    (11, generate_lines(10, 12)),
    (12, "\n".join([generate_lines(12, 20)] * 3)),
    (13, generate_lines(13, 9)),
    (13, generate_lines(13, 9)),
    (14, generate_lines(14, 20_000)),
    (15, "one line"),
    (16, "one line"),
    (17, "\n \n\n"),
    (18, "\n \n\n"),
    (19, ""),
    (20, None),
    (None, generate_lines(10, 12)),
]


def chunk_spans(lines: list[str], min_lines: int) -> list[range]:
    """Return chunk spans split at local minima of a signed rolling hash of each line and its predecessor."""
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        (current ^ previous << 1 ^ previous >> 63 ^ 1 << 63) % (1 << 64)
        for current, previous in zip(hashes, [0, *hashes])
    ]
    candidates = range(min_lines, len(lines) - min_lines + 1)
    offsets = [offset for offset in range(1 - min_lines, min_lines) if offset]
    boundaries = [
        i
        for i in candidates
        if all(rolling_hashes[i] < rolling_hashes[i + offset] for offset in offsets)
    ]
    return [
        range(*bounds)
        for bounds in pairwise([0, *boundaries, len(lines)])
        if len(lines) >= min_lines
    ]


def brute_force(
    rows: list[tuple], min_lines: int = 2, by_chunks: bool = True
) -> list[tuple]:
    """Return each row's ID, deduplicated text and four removal counts, tracking all chunks and runs in memory."""

    def is_duplicate(seen: dict, span: range) -> bool:
        first_id, first_end = seen.setdefault(
            tuple(lines[span.start : span.stop]), (doc_id, span.stop)
        )
        return first_id != doc_id or first_end <= span.start

    seen_chunks, seen_runs, results = {}, {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        nonblank_lines = {
            line_no: line
            for line_no, line in enumerate((text or "").split("\n"))
            if line.encode().strip()
        }
        line_numbers, lines = list(nonblank_lines), list(nonblank_lines.values())
        duplicate_chunks = [
            span
            for span in chunk_spans(lines, min_lines)
            if by_chunks and is_duplicate(seen_chunks, span)
        ]
        covered_indices = {i for span in duplicate_chunks for i in span}
        runs = (
            range(start, start + min_lines)
            for start in range(len(lines) - min_lines + 1)
        )
        duplicate_indices = covered_indices.union(
            *(
                run
                for run in runs
                if not covered_indices.issuperset(run) and is_duplicate(seen_runs, run)
            )
        )
        removed_lines = {
            line_no
            for i in duplicate_indices
            for line_no in range(
                line_numbers[i], line_numbers[i + (i + 1 in duplicate_indices)] + 1
            )
        }
        deduped_text = text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_lines
        )
        results[doc_id] = (
            doc_id,
            deduped_text,
            len(duplicate_chunks),
            len(covered_indices),
            len(duplicate_indices - covered_indices),
            len(removed_lines),
        )
    return [results[doc_id] for doc_id, _ in rows]


def test_chunks_cover_text_and_have_at_least_two_lines(spark):
    for text, chunks in (
        make_documents_df(spark, ROWS).select("text", line_chunks("text")).collect()
    ):
        if text is None:
            assert chunks is None
        else:
            nonblank_lines = [line for line in text.split("\n") if line.strip()]
            assert "\n".join(chunks) == "\n".join(nonblank_lines)
            assert all("\n" in chunk for chunk in chunks) or len(nonblank_lines) == 1


def test_chunk_boundaries_are_stable_across_offsets(spark):
    chunk_sets = [
        set(chunks)
        for (chunks,) in make_documents_df(spark, ROWS[:6])
        .select(line_chunks("text"))
        .collect()
    ]
    assert sum(chunk.count("\n") + 1 for chunk in set.intersection(*chunk_sets)) >= 20


def test_keeps_only_first_occurrence_of_chunk_or_run(spark):
    count_columns = (
        "n_removed_chunks",
        "n_chunk_lines",
        "n_run_lines",
        "n_removed_lines",
    )
    result = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, ROWS)),
        "doc_id",
        "text",
        *count_columns,
        "_key",
    )
    assert_same_rows(result, [(*row, "extra") for row in brute_force(ROWS)])
    assert_same_rows(
        [row[:2] for row in result],
        [row[:2] for row in brute_force(ROWS, by_chunks=False)],
    )
    rows_by_id = {row[0]: row for row in result}
    assert rows_by_id[11][1] == rows_by_id[None][1] == "" and rows_by_id[11][3:5] == (
        12,
        0,
    )
    assert rows_by_id[12][5] >= 20 and rows_by_id[13][5] == rows_by_id[14][5] == 0
    assert rows_by_id[5][3] > rows_by_id[5][4]


def test_blank_lines_are_ignored_in_runs_and_dropped_only_between_duplicates(spark):
    texts = [
        "one\n\nIntroduction\n\ntwo\n}\n",
        "three\n\nIntroduction\n\nfour\n}\n",
        "five\n\ntwo\n \n}\n\nsix",
    ]
    result = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert result == [*enumerate(texts[:2]), (2, "five\n\n\nsix")]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_short_duplicate_passages_regardless_of_context(spark, min_lines):
    rows = []
    for size in range(1, 8):
        for offset in range(5):
            doc_id = 10 * size + offset
            parts = [
                generate_lines(100 + doc_id, offset),
                generate_lines(size, size),
                generate_lines(200 + doc_id, 4 - offset),
            ]
            rows.append((doc_id, "\n".join(filter(None, parts))))

    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines=min_lines
    )
    result = collect_rows(deduped_df, "doc_id", "text", "n_removed_lines")
    assert_same_rows(
        result,
        [(*row[:2], row[-1]) for row in brute_force(rows, min_lines, by_chunks=False)],
    )
    for doc_id, _, n_removed in result:
        size, offset = divmod(doc_id, 10)
        assert n_removed == (size if offset and size >= min_lines else 0)


def test_keeps_run_overlapping_its_first_occurrence(spark):
    docs = make_documents_df(
        spark, [(1, "a\na\na"), (2, "b\nb\nb\nb\nb"), (3, "c\nd\ne\nc\nd")]
    )
    assert collect_rows(remove_repeated_chunks(docs), "doc_id", "text") == [
        (1, "a\na\na"),
        (2, "b\nb"),
        (3, "c\nd\ne"),
    ]


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "_line_hashes",
        lambda lines: transform(lines, lambda _: lit(7).cast("long")),
    )
    docs = make_documents_df(spark, [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")])
    assert collect_rows(remove_repeated_chunks(docs), "doc_id", "text") == [
        (1, "a\nb"),
        (2, "c\nd"),
        (3, ""),
    ]


def test_pairs_shortened_text_with_original(spark):
    original_docs = make_documents_df(
        spark,
        [
            (1, "a\nb\nc"),
            (1, "a\nb\nc"),
            (2, "d\ne"),
            (3, "f\ng"),
            (4, None),
            (None, "h\ni"),
        ],
    )
    docs = make_documents_df(
        spark,
        [
            (1, "c"),
            (1, "c"),
            (2, "d\ne"),
            (3, "unrelated"),
            (4, None),
            (5, "new"),
            (None, "h"),
        ],
    )
    assert collect_rows(find_shortened_texts(docs, original_docs)) == [("c", "a\nb\nc")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0
