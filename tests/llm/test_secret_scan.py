"""All credentials in these tests are fake."""

import hmac
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from fixledger.llm import secret_scan
from fixledger.llm.secret_scan import find_candidates, scan_secrets, train_secret_model
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import collect_rows, table


def files(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, path string", rows)
    )


def value(seed: int) -> str:
    return random.Random(seed).randbytes(16).hex()


def example(seed: int) -> tuple:
    """Build a sample row. Every fourth seed is a secret; negatives differ only in a context word, path or value."""
    name, candidate, path = [
        ("token", value(seed), "deploy/app.env"),
        ("commit", value(seed), "deploy/app.env"),
        ("token", value(seed), "tests/fixtures.env"),
        ("token", "insert_your_example_api_key_here", "deploy/app.env"),
    ][seed % 4]
    return seed, f'{prose(seed, 9)} {name} = "{candidate}" {prose(-seed, 9)}', path


def make_labelled_candidates(spark, rows):
    return find_candidates(files(spark, rows)).withColumn(
        "is_secret", col("doc_id") % 4 == 0
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        make_labelled_candidates(
            spark, [*map(example, range(200)), example(0), (None, "key=12345678", None)]
        )
    )


def test_finds_candidates_with_kinds_and_offsets(spark):
    pem_block = "-----BEGIN RSA PRIVATE KEY-----\nmadeUPmadeUPmadeUPmadeUP\n-----END RSA PRIVATE KEY-----"
    text = f"🦊 {pem_block} db://me:not-real@host password: 'n0t-re4l!' see http://a.example {value(1)} a=short"
    actual = collect_rows(
        find_candidates(files(spark, [(1, text, None)])),
        "start",
        "end",
        "kind",
        "candidate",
    )
    expected = [
        ("private_key", pem_block),
        ("url_password", "not-real"),
        ("quoted", "n0t-re4l!"),
        ("token", value(1)),
    ]
    expected.append(("assignment", "short"))
    assert [row[2:] for row in actual] == expected
    assert all(text[start:end] == candidate for start, end, _, candidate in actual)


def test_filters_false_positives_in_unseen_files(spark, model):
    secrets_df = scan_secrets(
        files(spark, map(example, range(1000, 1200))), model, digest_key=b"made up"
    )
    expected = [
        (seed, hmac.digest(b"made up", value(seed).encode(), "sha256").hex())
        for seed in range(1000, 1200, 4)
    ]
    assert collect_rows(secrets_df, "doc_id", "secret_hmac") == expected
    assert scan_secrets(files(spark, []), model).columns == [
        "doc_id",
        "path",
        "start",
        "end",
        "kind",
        "probability",
    ]


def test_extracts_full_values_regardless_of_length(spark):
    expected_by_line = {
        "password: hunter2": ["hunter2"],
        "pin=7": ["7"],
        'password = "a,b;c d\\"e"': ['a,b;c d\\"e'],
        "<password>n0t real</password>": ["n0t real"],
        "DB_PASSWORD=four made up words\nnext": ["four made up words"],
        'dsn: "User Id=sa;Password=Made#up;"': [
            "User Id=sa;Password=Made#up;",
            "sa",
            "Made#up",
        ],
    }
    candidates_df = find_candidates(
        files(
            spark,
            [(doc_id, line, None) for doc_id, line in enumerate(expected_by_line)],
        )
    )
    assert [
        row[2] for row in collect_rows(candidates_df, "doc_id", "start", "candidate")
    ] == sum(expected_by_line.values(), [])


def test_features_and_score_match_manual_calculation(spark, model):
    docs_df = files(spark, [(1, "commit token = testA1", "deploy/app.env")])
    [(features,)] = (
        find_candidates(docs_df).select(secret_scan._feature_vector(model)).collect()
    )
    transition_counts = {"aa": 3, "aA": 1, "A0": 1}
    cues = {
        "path:deploy",
        "path:app",
        "path:env",
        "before:commit",
        "before:token",
        "joint: = ",
        "next:\n",
    }
    assert features.toArray().tolist() == pytest.approx(
        [
            *(6, math.log2(6) - 1 / 3, 4 / 6),
            *(
                transition_counts.get(from_class + to_class, 0) / 6
                for from_class in "aA0."
                for to_class in "aA0."
            ),
            *(1, 1 - 1 / 2, 4 / 6, 0),
            *(float(cue in cues) for cue in model.cues),
        ]
    )
    tree_probs = [tree.predictProbability(features)[1] for tree in model.forest.trees]
    assert scan_secrets(
        docs_df, model, threshold=0
    ).first().probability == pytest.approx(sum(tree_probs) / len(tree_probs))


def test_scan_works_in_session_with_observed_metrics(spark, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert scan_secrets(files(spark, [example(0)]), model).count() == 1


def test_handles_null_empty_duplicate_and_long_rows(spark, model):
    _, text, path = example(2000)
    long_text = f"{prose(1, 100_000)} {'=' * 100_000} {text}"
    rows = [
        (1, None, path),
        (2, "", None),
        (3, long_text, path),
        *[(4, text, path)] * 2,
        (None, text, path),
    ]
    assert collect_rows(scan_secrets(files(spark, rows), model), "doc_id") == [
        (3,),
        (4,),
        (4,),
        (None,),
    ]
    assert (
        scan_secrets(
            files(spark, [(5, "x" * 100_000, None)]), model, threshold=0
        ).count()
        == 1
    )
    assert scan_secrets(files(spark, []), model).count() == 0


@pytest.mark.parametrize(("seeds", "n_found"), [([], 1), ([0], 1), ([1], 0)])
def test_missing_label_class_yields_constant_model(spark, seeds, n_found):
    model = train_secret_model(make_labelled_candidates(spark, map(example, seeds)))
    assert scan_secrets(files(spark, [example(3)]), model).count() == n_found
