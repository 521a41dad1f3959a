import pytest
from pyspark.sql.functions import col, count, count_if

from fixledger.llm import frames
from fixledger.llm.frames import split_by_keys


@pytest.mark.parametrize(("max_words", "most_strays"), [(1 << 21, 1500), (4, 95_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_strays
):
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", max_words)
    candidates_df, unmatched_df = split_by_keys(
        spark.range(100_000), "key", col("id"), spark.range(0, 100_000, 20)
    )
    n_candidates, n_true_positives = candidates_df.agg(
        count("*"), count_if(col("key") % 20 == 0)
    ).first()
    assert (
        n_true_positives == 5000
        and n_candidates - n_true_positives <= most_strays
        and n_candidates + unmatched_df.count() == 100_000
    )
