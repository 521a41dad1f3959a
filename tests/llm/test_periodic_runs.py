from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fixledger.llm import periodic_runs
from fixledger.llm.periodic_runs import collapse_runs, most_repeated_run
from tests.llm.corpus import make_documents_df, prose, words_of
from tests.support import collect_rows


def brute_force(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> tuple[list[tuple], str]:
    """Return the runs and collapsed text. Periods are tried in ascending order, so each span keeps its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in removed_indices
    )


def strongest(runs: list[tuple]) -> tuple | None:
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def as_tuples(runs: list[dict]) -> list[tuple]:
    return [tuple(run.values()) for run in runs]


def fibonacci_text(length: int) -> str:
    previous, current = "b", "a"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


ROWS = [
    (1, f"{prose(1, 10)} {'la ' * 24}{prose(2, 5)}"),
    (2, "la " * 23),
    (3, f"{prose(3, 9)}\n" * 3),
    (4, " ".join(f"{prose(3, 9)} ".split() * 3)[:-1]),
    (5, f"{'x ' * 30}y " * 4),
    (6, f"{'a b ' * 20}{'c d ' * 20}"),
    (7, "é é\tÉ\x0b\x0c\r\n" * 15),
    (8, fibonacci_text(3000)),
    (9, prose(9, 500)),
    (10, ""),
    (11, None),
    (12, " \n "),
    *[(13, "again " * 50)] * 2,
    (None, "again " * 50),
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 6)),
            max_size=6,
        ),
        min_size=1,
    ),
    st.integers(0, 8),
    st.integers(2, 4),
)
def test_runs_match_brute_force(text_segments, min_words, min_repeats):
    texts = [
        " ".join("".join(pattern * repeats for pattern, repeats in segments))
        for segments in text_segments
    ]
    result = periodic_runs._collapse_batch(
        pa.array(texts), min_words, min_repeats
    ).to_pylist()
    expected = [brute_force(text.split(), min_words, min_repeats) for text in texts]
    assert [(as_tuples(row["runs"]), row["collapsed"]) for row in result] == expected


def test_handles_edge_case_rows(spark):
    result = collapse_runs(make_documents_df(spark, ROWS)).withColumn(
        "strongest", most_repeated_run()
    )
    rows = result.toArrow().to_pylist()
    assert len(rows) == len(ROWS)
    for row in rows:
        runs, collapsed = brute_force(words_of(row["text"]))
        assert (as_tuples(row["runs"]), row["collapsed"], row["_record"]) == (
            runs,
            collapsed,
            "extra",
        )
        assert (row["strongest"] and tuple(row["strongest"].values())) == strongest(
            runs
        )


def test_most_repeated_run_returns_first_on_tie(spark):
    result = collapse_runs(make_documents_df(spark, ROWS[5:6])).select(
        most_repeated_run()
    )
    assert collect_rows(result) == [({"start": 0, "length": 40, "period": 2},)]


def test_collapses_runs_in_very_long_texts(spark):
    pattern = " ".join(map(str, range(70_000)))
    docs = make_documents_df(
        spark,
        [
            (1, "start " + "again " * 400_000),
            (2, f"{pattern} {pattern} {pattern} 0 1 end"),
        ],
    )
    result = collapse_runs(docs).orderBy("doc_id").select("runs", "collapsed").collect()
    assert [list(map(tuple, runs)) for runs, _ in result] == [
        [(1, 400_000, 1)],
        [(0, 210_002, 70_000)],
    ]
    assert [collapsed for _, collapsed in result] == ["start again", f"{pattern} end"]


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
