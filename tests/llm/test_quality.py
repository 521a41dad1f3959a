import math

import numpy as np
import pyarrow as pa
import pytest

from fixledger.llm import quality
from fixledger.llm.quality import filter_by_quality, quality_score, train_quality_model
from fixledger.llm.training import sample_texts
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns
from tests.support import collect_rows, table

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by inserting symbols between synthetic words."""
    return prose(seed, n_words).replace(" ", [" | ", "$$$ "][seed % 2])


def make_examples(start_id: int, count: int) -> list[tuple]:
    labels = {seed: int(seed % 3 > 0) for seed in range(start_id, start_id + count)}
    return [
        (seed, (prose if label else junk)(seed, 20 + seed % 90), label)
        for seed, label in labels.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, prose(1, 30), 1),
        (500, None, 0),
        (501, junk(1, 30), None),
        (502, junk(2, 30), 7),
        *make_examples(0, 3),
    ]
    return train_quality_model(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, make_examples(0, 150) + edge_cases)
        ),
        steps=150,
    )


def test_classifies_held_out_documents_correctly(spark, model):
    held_out_rows = make_examples(1000, 150)
    filtered_df = filter_by_quality(table(spark, LABELLED_SCHEMA, held_out_rows), model)
    assert collect_rows(filtered_df) == [row for row in held_out_rows if row[2]]


def test_score_uses_entire_text(spark, model):
    rows = [
        (1, prose(1, 500) + junk(1, 200_000)),
        (2, junk(2, 500) + prose(2, 200_000)),
    ]
    assert collect_rows(
        filter_by_quality(make_documents_df(spark, rows), model), "doc_id", "score"
    ) == [(2, "extra")]


def test_edge_case_rows_have_valid_probabilities(spark, model):
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "x")]
    scores = [
        score
        for _, score in collect_rows(
            make_documents_df(spark, rows).select("doc_id", quality_score(model))
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx([scores[0]] * 2 + [scores[2]] * 3, abs=1e-5)
    assert filter_by_quality(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "n_kept"), [([], 1), ([(1, "a", 1)], 1), ([(1, "a", 0)], 0)]
)
def test_missing_class_produces_constant_model(spark, rows, n_kept):
    assert (
        filter_by_quality(
            make_documents_df(spark, [(1, "b")]),
            train_quality_model(table(spark, LABELLED_SCHEMA, rows)),
        ).count()
        == n_kept
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = table(spark, LABELLED_SCHEMA, make_examples(0, 300))
    base_sample, repartitioned_sample = (
        collect_rows(
            sample_texts(
                labelled_df.repartition(n), "doc_id", "quality", "text", 50, 4000
            )
        )
        for n in (1, 5)
    )
    assert base_sample == repartitioned_sample
    assert all(
        3900
        < sum(len(data) for label, _, data in base_sample if label == class_label)
        <= 4000
        for class_label in "01"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    is_good = np.array([True, False])
    model = quality._init_model(rng)
    texts = pa.array([prose(1, 90).encode(), junk(2, 9).encode()])

    def compute_loss(weights: quality.QualityModel) -> float:
        chunks, counts = quality._chunk_texts(texts)
        probabilities = quality._predict_probabilities(
            weights, quality._conv_max_pool(weights, chunks)[0], counts
        )[0]
        return -np.log(np.where(is_good, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        quality._compute_gradients(model, texts, is_good)._asdict().items()
    ):
        step = (gradient / np.linalg.norm(gradient) * 1e-3).astype(np.float32)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: getattr(model, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


def test_scores_match_reference_forward_pass(spark, model):
    def predict_probability(text: str) -> float:
        text_bytes, logits = list(text.encode()), []
        last_start = max(len(text_bytes) - quality.CHUNK_BYTES, 0)
        for start in [*range(0, last_start, quality.CHUNK_STRIDE), last_start]:
            chunk = (text_bytes[start:] + [256] * quality.CHUNK_BYTES)[
                : quality.CHUNK_BYTES
            ]
            windows = (
                chunk[i : i + quality.FILTER_BYTES]
                for i in range(len(chunk) - quality.FILTER_BYTES + 1)
            )
            inputs = [
                [value for byte in window for value in model.embedding[byte]]
                for window in windows
            ]
            pooled = [
                max(np.dot(weights, values) for values in inputs)
                for weights in model.filters
            ]
            hidden = [
                math.tanh(np.dot(pooled, unit_weights) + bias)
                for unit_weights, bias in zip(model.hidden.T, model.hidden_bias)
            ]
            logits.append(np.dot(hidden, model.output))
        return 1 / (1 + math.exp(-sum(logits) / len(logits) - model.output_bias[0]))

    texts = ["", prose(1, 5), prose(2, 90) + junk(2, 60), junk(3, 12) + prose(3, 30)]
    scores = collect_rows(
        make_documents_df(spark, enumerate(texts)).select(
            "doc_id", quality_score(model)
        )
    )
    assert [score for _, score in scores] == pytest.approx(
        [predict_probability(text) for text in texts], rel=1e-3
    )


def test_duplicate_rows_do_not_change_sample(spark):
    labelled_dfs = (
        table(spark, LABELLED_SCHEMA, make_examples(0, 30) * repeats)
        for repeats in (1, 1000)
    )
    base_sample, duplicated_sample = (
        collect_rows(sample_texts(labelled_df, "doc_id", "quality", "text", 8, 40_000))
        for labelled_df in labelled_dfs
    )
    assert base_sample == duplicated_sample and {
        label for label, *_ in base_sample
    } == {"0", "1"}
