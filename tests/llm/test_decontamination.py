import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fixledger.llm import decontamination
from fixledger.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_same_rows, collect_rows, table

BENCHMARK_ITEMS = [
    (1, prose(1, 20)),
    (2, prose(2, 70)),
    (3, prose(3, 70)),
    (4, "ab cd ef " * 8),
    (5, "Just three WORDS"),
]
EDGE_CASE_ITEMS = [
    *BENCHMARK_ITEMS,
    BENCHMARK_ITEMS[0],
    (6, BENCHMARK_ITEMS[0][1]),
    (7, None),
    (8, " ?! "),
    (None, prose(9, 12)),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


ROWS = [
    (1, f"{prose(11, 33)} {BENCHMARK_ITEMS[0][1]} {prose(12, 9)}"),
    (2, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")),
    (3, f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}"),
    (4, " ".join(BENCHMARK_ITEMS[1][1].split()[:35])),
    (5, "ab cd ef " * 20),
    (6, "ab cd ef ab cd ef ab " + prose(13, 30)),
    (7, "so: just three words."),
    (8, prose(14, 300)),
    (9, ""),
    (10, None),
    (None, prose(9, 12)),
    *[(11, BENCHMARK_ITEMS[2][1])] * 2,
    *(
        (
            20 + position,
            f"{prose(position, 5)} {replace_words(BENCHMARK_ITEMS[1][1], position)}",
        )
        for position in range(0, 70, 6)
    ),
    (97, " ".join(BENCHMARK_ITEMS[1][1].split()[1:])),
    (98, "ab cd ef " * 7),
    (99, replace_words(BENCHMARK_ITEMS[1][1], 10, 30, 50)),
]


def hash_shingles(words: list[str], width: int) -> list[int]:
    def hash_shingle(shingle: list[str]) -> int:
        digest = 42
        for word in shingle:
            digest = xxh64_intdigest(word.encode(), digest)
        return digest

    return [hash_shingle(words[i : i + width]) for i in range(len(words) - width + 1)]


def simhash_bits(shingles: list[int]) -> np.ndarray:
    return 2 * np.unpackbits(np.array(shingles, np.uint64).view(np.uint8)).reshape(
        -1, 64
    ).sum(axis=0) > len(shingles)


def brute_force(
    text: str | None, search: LeakSearchConfig, items: list[tuple] = EDGE_CASE_ITEMS
) -> tuple:
    """Compare every window with every benchmark item, without filtering by SimHash fingerprint."""
    words = re.findall(r"\w+", (text or "").lower())
    matches = []
    for item_id, item in items:
        if item_words := re.findall(r"\w+", (item or "").lower()):
            width = min(search.shingle_words, len(item_words))
            item_shingles, doc_shingles = Counter(
                hash_shingles(item_words, width)
            ), hash_shingles(words, width)
            for start in range(max(len(doc_shingles) - item_shingles.total(), 0) + 1):
                window = doc_shingles[start : start + item_shingles.total()]
                similarity = (Counter(window) & item_shingles).total() / (
                    Counter(window) | item_shingles
                ).total()
                if similarity >= search.threshold:
                    first_word = next(
                        i
                        for i, shingle in enumerate(window, start)
                        if shingle in item_shingles
                    )
                    matches.append((-similarity, item_id or 0, first_word, item_id))
    if not matches:
        return False, 0, None, None, None
    neg_similarity, _, first_word, item_id = min(matches)
    return (
        True,
        len({match[1] for match in matches}),
        item_id,
        -neg_similarity,
        first_word,
    )


def make_benchmark_df(spark, items=EDGE_CASE_ITEMS):
    return table(spark, "item_id long, text string", items)


@pytest.mark.parametrize(
    ("search", "broadcast_values"),
    [
        (LeakSearchConfig(), 1_000_000),
        (LeakSearchConfig(3, 0.6, radius=31, blocks=8), 0),
    ],
)
def test_flag_contaminated_matches_brute_force(
    spark, monkeypatch, search, broadcast_values
):
    monkeypatch.setattr(decontamination, "BROADCAST_VALUES", broadcast_values)
    flagged_df = flag_contaminated(
        make_documents_df(spark, ROWS), make_benchmark_df(spark), search=search
    )
    result = collect_rows(
        flagged_df,
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "similarity",
        "first_word",
    )
    assert_same_rows(
        result, [(doc_id, *brute_force(text, search)) for doc_id, text in ROWS]
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=11, blocks=5)]
)
def test_finds_all_edited_quotes_within_hamming_radius(spark, search):
    # Each synthetic quote has one word replaced, which lowers its similarity to exactly 0.8.
    items = [(item_id, prose(300 + item_id, 49)) for item_id in range(25)]
    quotes = [
        (item_id, item, replace_words(item, position))
        for item_id, item in items
        for position in range(4, 45)
    ]
    fingerprints = {
        text: simhash_bits(hash_shingles(text.split(), 5))
        for _, *texts in quotes
        for text in texts
    }
    distances = [
        (fingerprints[item] != fingerprints[quote]).sum() for _, item, quote in quotes
    ]
    assert max(distances) <= LeakSearchConfig().radius

    docs = make_documents_df(
        spark, [(doc_id, quote) for doc_id, (_, _, quote) in enumerate(quotes)]
    )
    result = collect_rows(
        flag_contaminated(docs, make_benchmark_df(spark, items), search=search),
        "doc_id",
        "item_id",
        "similarity",
    )
    expected = [
        (quote[0], 0.8) if distance <= search.radius else (None, None)
        for quote, distance in zip(quotes, distances)
    ]
    assert_same_rows(
        result, [(doc_id, *match) for doc_id, match in enumerate(expected)]
    )


def test_window_pruning_preserves_best_match(spark):
    def make_random_rows(count: int, max_words: int) -> list[tuple]:
        return [
            (row_id, " ".join(rng.choices("abc", k=rng.randrange(3, max_words))))
            for row_id in range(count)
        ]

    # With a three-word vocabulary, many shingles match a benchmark item and many windows tie.
    rng = random.Random(1)
    search = LeakSearchConfig(3, 0.7, radius=64, blocks=64)
    items = make_random_rows(8, 14)
    rows = make_random_rows(300, 40)
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), search=search
    )
    result = collect_rows(
        flagged_df,
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "similarity",
        "first_word",
    )
    assert_same_rows(
        result, [(doc_id, *brute_force(text, search, items)) for doc_id, text in rows]
    )


def test_drop_contaminated_preserves_clean_documents(spark):
    long_rows = [
        (100, f"{prose(15, 100_000)} {BENCHMARK_ITEMS[0][1]}"),
        (101, prose(16, 100_000)),
    ]
    docs = make_documents_df(spark, ROWS + long_rows)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id") == [
        (4,),
        (6,),
        (8,),
        (9,),
        (10,),
        (99,),
        (101,),
    ]


def test_matching_is_consistent_across_item_lengths(spark):
    items = [
        (size, " ".join(f"w{size}x{i}" for i in range(size)))
        for size in (250, 251, 40_000)
    ]
    rows = []
    for size, item in items:
        first_half, all_but_last = (
            " ".join(item.split()[:count]) for count in (size // 2 + 1, size - 1)
        )
        rows += [
            (10 * size, f"{prose(18, 300)} {item}"),
            (10 * size + 1, all_but_last),
            (10 * size + 2, first_half),
        ]
    result = collect_rows(
        flag_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        "doc_id",
        "similarity",
    )
    expected = [
        similarity
        for size, _ in items
        for similarity in (1, (size - 5) / (size - 4), None)
    ]
    assert [similarity for _, similarity in result] == expected


def test_drops_documents_with_partially_removed_quotes(spark):
    words = BENCHMARK_ITEMS[1][1].split()
    clean_text = prose(20, 30)
    head = " ".join(words[:30])
    tail = " ".join(words[30:])
    original_by_text = {
        f"{clean_text}\n{tail}": f"{clean_text}\n{head}\n{tail}",
        clean_text: f"{clean_text}\n{head}\n{tail}",
        tail: f"{clean_text}\n{tail}",
    }
    docs = make_documents_df(spark, enumerate(original_by_text))
    cuts_df = table(spark, "text string, uncut string", original_by_text.items())
    assert collect_rows(
        drop_contaminated(docs, make_benchmark_df(spark), cuts=cuts_df), "doc_id"
    ) == [(1,), (2,)]


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS[:1])
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)
