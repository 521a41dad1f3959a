import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixledger.llm.substring_dedup import remove_repeated_substrings
from fixledger.llm.suffix_sort import suffix_arrays
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_same_rows


def brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, computed by counting every window in the corpus."""
    corpus = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in corpus for i in range(len(data) - length + 1)
    )
    results = []
    for data in corpus:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_equals_brute_force(spark, rows, length, **options):
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    expected = [
        (doc_id, *rest)
        for (doc_id, _), rest in zip(
            rows, brute_force([text for _, text in rows], length)
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept))
            for row in result
        ],
        expected,
    )
    assert all(row.data == "extra" for row in result)


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=40) | st.text("ab\0", max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_sort(strings):
    expected, offset = [], 0
    for string in strings:
        expected += [
            offset + i for i in sorted(range(len(string)), key=lambda i: string[i:])
        ]
        offset += len(string)
    sizes = np.array([len(string) for string in strings])
    assert (
        suffix_arrays(np.frombuffer(b"".join(strings), np.uint8), sizes).tolist()
        == expected
    )


def test_edge_cases_match_brute_force_at_full_window_length(spark):
    passage = prose(0, 60)
    ascii_only = prose(1, 200, "abcdefg")
    rows = [
        *(
            (doc_id, f"{prose(doc_id, doc_id)} {passage} {prose(100 + doc_id, 40)}")
            for doc_id in range(2, 80)
        ),
        (80, f"<{ascii_only[:200]}>{ascii_only[300:499]}<"),
        (81, f"[{ascii_only[:200]}]{ascii_only[300:499]}["),
        (82, "a" * 200),
        (83, "b" * 201),
        (84, "ab " * 3000),
        (85, f"é{ascii_only[600:800]}é"),
        (86, f"ɩ{ascii_only[600:800]}è"),
        (87, f"{prose(200, 30_000)} {passage}"),
        *[(88, prose(201, 50))] * 2,
        (88, "short"),
        *[(None, prose(202, 50))] * 2,
        (89, ""),
        (90, None),
    ]
    assert_equals_brute_force(spark, rows, 200)


@pytest.mark.parametrize(("length", "bucket_pieces"), [(2, 1), (13, 2), (16, 64)])
def test_small_alphabet_texts_match_brute_force(spark, length, bucket_pieces):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, rows, length, bucket_pieces=bucket_pieces)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).count() == 0
