import random

import numpy as np
import pyarrow as pa
import pytest

from fixledger.llm import window_dedup
from fixledger.llm.window_dedup import (
    PartitionConfig,
    split_into_pieces,
    remove_duplicate_windows,
)
from fixledger.llm.words import split_words
from fixledger.session import session_settings
from tests.llm.corpus import make_documents_df, prose, words_of
from tests.support import assert_same_rows

PASSAGE = prose(99, 60)
ROWS = [
    *(
        (doc_id, f"{prose(doc_id, doc_id)} {PASSAGE} {prose(50 + doc_id, 7)}")
        for doc_id in range(-2, 30)
    ),
    (40, " ".join(PASSAGE.split()[:13])),
    (41, " ".join(PASSAGE.split()[:12])),
    (42, PASSAGE.replace(" ", " \t\x0b\x0c\r\n")),
    (43, PASSAGE.upper()),
    (44, PASSAGE.replace(" ", "\xa0")),
    (45, f"{prose(45, 20)} {prose(45, 20)}"),
    *[(46, prose(46, 30))] * 2,
    (46, f"{prose(46, 30)} {PASSAGE}"),
    (47, "la " * 200),
    (48, f"{'la ' * 13}end {'la ' * 12}"),
    (49, f"{prose(45, 20)} between {prose(46, 30)}"),
    (60, ""),
    (61, None),
    (62, " \n"),
    (None, f"{prose(70, 20)} {PASSAGE}"),
    (None, prose(70, 20)),
]


def brute_force(rows: list[tuple], window: int = 13) -> list[tuple]:
    """Return each row's ID, word count, removed count, removed spans and remaining text by indexing every window."""

    def get_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words = words_of(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_windows(words))
            if first_doc_ids.setdefault(ngram, doc_id) != doc_id
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        span_starts = sorted(i for i in removed if i - 1 not in removed)
        span_ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                list(zip(span_starts, span_ends)),
                remaining_text,
            )
        )
    return result


def run_window_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_duplicate_windows(
        make_documents_df(spark, rows), **options
    ).collect()
    assert all(row.key == row.bucket == row._found == "extra" for row in result)
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            row.kept,
        )
        for row in result
    ]


@pytest.mark.parametrize(
    "partitioning", [PartitionConfig(), PartitionConfig(2, bucket_pieces=4, passes=1)]
)
def test_removes_windows_seen_in_lower_id_documents(spark, partitioning):
    # Use small Arrow batches so that buckets span batch boundaries.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            run_window_dedup(spark, ROWS, partitioning=partitioning), brute_force(ROWS)
        )


@pytest.mark.parametrize("window", [1, 7])
def test_skewed_buckets_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(window_dedup, "MAX_SALTED_BUCKETS", 2)
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    result = run_window_dedup(
        spark,
        rows,
        window=window,
        partitioning=PartitionConfig(2, bucket_pieces=8, passes=1),
    )
    assert_same_rows(result, brute_force(rows, window))


def test_salts_hot_buckets_and_caps_broadcast_size(spark, monkeypatch):
    texts_df = make_documents_df(
        spark, [(doc_id, PASSAGE) for doc_id in range(3000)]
    ).selectExpr("binary(text) AS data")
    salt_counts = dict(window_dedup._salts(texts_df, 13, PartitionConfig()).collect())
    assert set(salt_counts) == set(
        split_into_pieces(split_words(pa.array([PASSAGE])), 13, 4)[2]
    )
    assert all(3000 / count <= 512 for count in salt_counts.values())
    monkeypatch.setattr(window_dedup, "MAX_SALTED_BUCKETS", 3)
    assert window_dedup._salts(texts_df, 13, PartitionConfig()).count() <= 3


def test_groups_adjacent_windows_into_pieces():
    starts, window_counts, _ = split_into_pieces(
        split_words(pa.array([prose(1, 5012)])), 13, 4
    )
    assert (
        np.array_equal(starts, window_counts.cumsum() - window_counts)
        and window_counts.sum() == 5000
    )
    assert window_counts.mean() > 5


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(window_dedup, "xxh64_intdigest", len)
    rows = [(1, "ab " * 13), (2, "ab " * 12 + "ba"), (3, "ab " * 14)]
    assert_same_rows(run_window_dedup(spark, rows), brute_force(rows))


def test_very_long_texts(spark):
    long_text = prose(5, 200_000)
    rows = [
        (1, f"{long_text} {PASSAGE}"),
        (2, PASSAGE),
        (3, f"{prose(6, 20)} {long_text}"),
    ]
    assert_same_rows(run_window_dedup(spark, rows), brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert run_window_dedup(spark, []) == []
