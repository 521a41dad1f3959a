"""Correctness tests for row numbering and lookups that avoid shuffling wide rows."""

import random
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import spark_partition_id

from fixledger.operators import blocks, tracking
from fixledger.operators.columns import conform_to_schema
from fixledger.schemas import STAGING
from fixledger.session import joins_in_place, session_settings
from tests.support import assert_same_rows, collect_rows, table

IDS = [*random.Random(2).sample(range(-20_000, 40_000), 3_000), -(2**63), 2**63 - 1]


def numbered(ids: list[int | None]) -> list[tuple]:
    return list(enumerate(sorted(ids, key=lambda id: (id is not None, id or 0)), 1))


@pytest.mark.parametrize(
    "ids",
    [IDS, [5, 70, 5, 9], [3, None, -70_000], []],
    ids=["unique", "repeat", "null", "none"],
)
def test_row_numbers_are_consecutive_in_id_order(spark, ids):
    df = table(spark, "id long", zip(ids)).repartition(3)
    assert collect_rows(
        blocks.renumber(df, "number", "id"), "number", "id"
    ) == numbered(ids)
    assert collect_rows(
        blocks.add_row_numbers_by_block(df, "number", ["id"]), "number", "id"
    ) == numbered(ids)


def test_row_numbers_are_unchanged_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_BROADCAST_BLOCKS", 2)
    assert collect_rows(
        blocks.renumber(table(spark, "id long", zip(IDS)), "number", "id"),
        "number",
        "id",
    ) == numbered(IDS)


def test_sparse_join_is_exact_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_MARK_WORDS", 4)
    lookup = {id: str(id) for id in IDS[-100:]}
    df = table(spark, "id long", zip([*IDS, None]))
    joined_df = blocks.join_sparse(
        df,
        table(spark, "id long, name string", [*lookup.items(), (None, "none")]),
        "id",
    )
    assert_same_rows(
        collect_rows(joined_df), [(id, lookup.get(id)) for id in [*IDS, None]]
    )


def test_overlapping_contexts_restore_session_config(spark):
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(joins_in_place(spark))
        with joins_in_place(spark):
            outer_stack.close()
            assert spark.conf.get(config_key) == "false"
    assert spark.conf.get(config_key) == "true"


def test_untracked_rows_are_not_shuffled(spark):
    ids_df = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS stg_finding_id", "id AS finding_object_id"
    )
    feed_df = table(
        spark,
        "feed_id long, finding_object_id string, notes string",
        [(1, "7", "seen")],
    )
    shuffle_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, shuffle_config):
        state = tracking.build_tracking_state(
            feed_df, tracking.find_rejected_feeds(feed_df)
        )
        tracked_df = tracking.apply_tracking(conform_to_schema(ids_df, STAGING), state)
        partition_counts_df = tracked_df.groupBy(
            spark_partition_id().alias("task"), "notes"
        ).count()
        assert collect_rows(partition_counts_df, "notes", "count") == [
            ("seen", 1),
            (None, 999),
        ]
