import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixledger.llm import language
from fixledger.llm.language import (
    SuffixAutomaton,
    count_phrases,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

REPEATS = st.sampled_from([1, 2, 64, 512, 700])
LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "ak ol im ner ut".split(),
    "cc": "да но ми рус ту".split(),
}


def make_examples(start_id: int, count: int) -> list[tuple]:
    labels = {
        seed: ["aa", "aa", "aa", "bb", "cc"][seed % 5]
        for seed in range(start_id, start_id + count)
    }
    return [
        (seed, prose(seed, 12, SYLLABLES[lang]), lang) for seed, lang in labels.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "ka lo", "aa"),
        (900, None, "dd"),
        (901, "12 34", "ee"),
        (902, "ka lo", None),
        *make_examples(0, 2),
    ]
    return train_language_model(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, make_examples(0, 200) + edge_cases)
        )
    )


def count_phrases_greedy(sample: str, text: str) -> int:
    count, phrase = 0, "\0"
    for char in text:
        phrase += char
        if phrase not in sample:
            count, phrase = count + 1, char
    return count


def count_phrases_with_automaton(sample: str, texts: list[str]) -> list[int]:
    automaton = SuffixAutomaton(
        "xx", len(sample), *language._build_automaton_edges(sample.encode()).T
    )
    return count_phrases([automaton], [text.encode() for text in texts])[0].tolist()


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=50),
    st.lists(st.tuples(st.text("abcd", min_size=1), REPEATS), min_size=1),
)
def test_phrase_counts_match_greedy_parsing(sample, segments):
    texts = [pattern * repeats for pattern, repeats in segments]
    assert count_phrases_with_automaton(sample, texts) == [
        count_phrases_greedy(sample, text) for text in texts
    ]


def test_phrase_length_is_unbounded():
    sample = prose(1, 2000)
    texts = [
        sample,
        sample[7:1031],
        sample[900:] + sample[:1500],
        prose(2, 900) + sample[100:5000] + prose(3, 90),
    ]
    assert count_phrases_with_automaton(sample, texts) == [
        1,
        1,
        *(count_phrases_greedy(sample, text) for text in texts[2:]),
    ]


def test_predictions_and_scores_match_greedy_parsing(spark):
    samples = {
        lang: prose(1, 40 * scale, syllables)
        for scale, (lang, syllables) in enumerate(SYLLABLES.items(), 1)
    }
    trained_model = train_language_model(
        table(
            spark, LABELLED_SCHEMA, [(1, text, lang) for lang, text in samples.items()]
        )
    )
    rows = [
        (seed, prose(seed, seed, SYLLABLES["aa"] + SYLLABLES["bb"]))
        for seed in (1, 2, 3, 9, 400)
    ]
    expected = []
    phrase_bits = {
        lang: math.log2(len(text.encode()) + 2) for lang, text in samples.items()
    }
    for doc_id, text in rows:
        costs = {
            lang: count_phrases_greedy(f" {samples[lang]} ", f" {text} ")
            * phrase_bits[lang]
            / max(phrase_bits.values())
            for lang in samples
        }
        best_lang = min(costs, key=costs.get)
        expected.append(
            (
                doc_id,
                best_lang,
                1 / sum(math.exp(costs[best_lang] - cost) for cost in costs.values()),
            )
        )
    result = identify_language(make_documents_df(spark, rows), trained_model)
    assert_same_rows(collect_rows(result, "doc_id", "lang_pred", "score"), expected)


def test_duplicate_rows_do_not_change_model(spark):
    base_model, duplicated_model = (
        train_language_model(
            table(spark, LABELLED_SCHEMA, make_examples(0, 20) * repeats)
        )
        for repeats in (1, 1000)
    )
    assert [automaton[:2] for automaton in duplicated_model] == [
        automaton[:2] for automaton in base_model
    ] and len(base_model) == 3


def test_identifies_language_of_held_out_texts(spark, model):
    assert [automaton.language for automaton in model] == ["aa", "bb", "cc"]
    held_out_df = table(spark, LABELLED_SCHEMA, make_examples(1000, 200))
    result = collect_rows(
        identify_language(held_out_df, model), "lang", "lang_pred", "score"
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in result
    )


def test_handles_edge_case_rows(spark, model):
    mostly_bb_text = prose(1, 2000, SYLLABLES["aa"]) + prose(
        2, 200_000, SYLLABLES["bb"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € \0"),
        (4, mostly_bb_text),
        *[(5, "РУСДА")] * 2,
        (None, "Kalo, mi!"),
    ]
    result = collect_rows(
        identify_language(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
        "_record",
    )
    assert [row[1] for row in result] == ["und", "und", "und", "bb", "cc", "cc", "aa"]
    assert all(
        (score == 0) == (lang == "und") and extra == "extra"
        for _, lang, score, extra in result
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, LABELLED_SCHEMA, [(1, "ka lo", "zz"), (2, "ka lo", "yy")])
    )
    assert collect_rows(
        identify_language(make_documents_df(spark, [(1, "ka")]), tied_model),
        "lang_pred",
        "score",
    ) == [("yy", 0.5)]


def test_handles_empty_inputs(spark, model):
    assert identify_language(make_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert collect_rows(
        identify_language(make_documents_df(spark, [(1, "ka")]), empty_model),
        "lang_pred",
    ) == [("und",)]
