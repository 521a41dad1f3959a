"""Test operator options and error cases that the built-in queries do not cover."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from fixledger.errors import InputError
from fixledger.operators import (
    columns,
    compare,
    flags,
    keys,
    ranking,
    reshape,
    rules,
    summaries,
    tracking,
)
from fixledger.operators.object_map import extend_object_map, build_unknown_row
from fixledger.schemas import SEVERITIES
from tests.support import collect_rows, table


def test_require_columns_reports_missing_columns(spark):
    df = table(spark, "Category string", [])
    columns.require_columns(df, ["CATEGORY"])
    with pytest.raises(InputError, match="severity, issue_name"):
        columns.require_columns(df, ["category", "severity", "issue_name"])


def test_conform_to_schema_matches_columns_case_insensitively(spark):
    df = table(spark, "`A.b` string, N string, extra int", [("", "7", 1)])
    conformed_df = columns.conform_to_schema(
        df, StructType.fromDDL("n long, `a.B` string, absent date")
    )
    assert conformed_df.dtypes == [
        ("n", "bigint"),
        ("a.B", "string"),
        ("absent", "date"),
    ]
    assert collect_rows(conformed_df) == [(7, None, None)]
    with pytest.raises(InputError):
        columns.conform_to_schema(df, StructType.fromDDL("other string"))


def test_select_like_always_keeps_key_columns(spark):
    df = table(spark, "Id int, risk int, risk_note int, other int", [])
    assert columns.select_like(df, ["RISK*"], ["*note", "id"], key=["id"]).columns == [
        "Id",
        "risk",
    ]


def test_extend_object_map_preserves_ids_and_deduplicates_hosts(spark):
    stamp = columns.AuditStamp(datetime(2025, 3, 9, 2, 30), "loader")
    allowlist_df = table(
        spark, "server_name string", [("sql01",), ("SQL02",), ("SQL03",)]
    )
    first_df, second_df = (
        table(spark, "affected_targets string", [(targets,)])
        for targets in ("SQL02", "sql02;SQL01;SQL09")
    )
    hosts_df = build_unknown_row(spark, stamp=stamp)
    for raw_df in (first_df, second_df, second_df):
        hosts_df = extend_object_map(hosts_df, raw_df, allowlist_df, stamp=stamp)
    assert collect_rows(hosts_df, "object_map_id", "object_name") == [
        (1, "Unknown"),
        (2, "SQL02"),
        (3, "SQL01"),
    ]
    assert set(collect_rows(hosts_df, "created_date", "modified_by")) == {
        (stamp.time, "loader")
    }


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.tuples(
            st.sampled_from("aAbc"),
            st.sampled_from("xXyz"),
            st.sampled_from(SEVERITIES),
        ),
        min_size=10,
    ),
    st.integers(1, 9),
)
def test_issues_are_dense_ranked_by_severity_and_first_occurrence(
    spark, rows, num_partitions
):
    sort_keys = {}
    for id, (host, name, severity) in sorted(rows.items()):
        sort_keys.setdefault((host + name).upper(), (SEVERITIES.index(severity), id))
    ranked_issues = sorted(sort_keys, key=sort_keys.get)
    schema = "stg_finding_id long, normalized_object string, finding_name string, risk_level string, priority_rank long"
    staged_df = table(
        spark, schema, [(id, *row) for id, row in rows.items()]
    ).repartition(num_partitions)
    assert collect_rows(
        ranking.priority_rank(staged_df), "stg_finding_id", "priority_rank"
    ) == [
        (id, ranked_issues.index((host + name).upper()) + 1)
        for id, (host, name, _) in sorted(rows.items())
    ]


def test_tracking_feed_requires_key_and_non_key_column(spark):
    for schema in (
        "feed_id long, notes string",
        "feed_id long, finding_object_id string",
    ):
        with pytest.raises(InputError):
            tracking.clean_tracking(table(spark, schema, []))


def test_count_cleaning_losses_reports_skipped_rows_and_unparseable_dates(spark):
    rows = [
        (1, "1", "soon"),
        (1, "2", "1900-01-01"),
        (1, "3", ""),
        (1, " 4", "soon"),
        (1, None, None),
    ]
    feed_df = table(
        spark, "feed_id long, Finding_Object_Id string, END_DATE string", rows
    )
    assert tracking.count_cleaning_losses(feed_df) == {
        "skipped_rows": 2,
        "unreadable_dates": 1,
    }


def test_lookup_matches_long_and_int_join_keys(spark):
    df = table(spark, "key long", [(1,), (2**40,), (None,)])
    prices_df = table(
        spark, "id int, line int, price int", [(1, 2, 60), (1, 1, 50), (None, 3, 70)]
    )
    joined_df = keys.lookup_first(
        df, "key", prices_df, "id", ["line"], ignore_case=False
    )
    assert collect_rows(joined_df, "key", "price") == [
        (1, 50),
        (2**40, None),
        (None, None),
    ]


def test_merge_diff_without_ordering_rejects_duplicate_keys(spark):
    old_df = table(
        spark, "key int, text string", [(1, "a"), (2, "b"), (None, None), (3, "c")]
    )
    new_df = table(
        spark, "key int, text string", [(1, "A"), (2, "b "), (None, None), (4, "d")]
    )
    statuses = collect_rows(
        compare.merge_diff(old_df, new_df, ["key"], ["text"]), "key", "diff_status"
    )
    assert statuses == [
        (1, "Same"),
        (2, "Changed"),
        (3, "Removed"),
        (4, "Added"),
        (None, "Same"),
    ]
    with pytest.raises(SparkRuntimeException, match="more than once"):
        compare.merge_diff(old_df, new_df.union(new_df), ["key"], ["text"]).collect()


def test_tables_are_unioned_by_name_or_position(spark):
    east_df = table(spark, "a int, b int", [(1, 2)])
    west_df = table(spark, "b int, c int", [(3, 4)])
    assert collect_rows(reshape.union_by_name([east_df, west_df])) == [
        (1, 2, None),
        (None, 3, 4),
    ]
    assert collect_rows(reshape.stack_tables({"east": east_df, "west": west_df})) == [
        (1, 2, "east"),
        (3, 4, "west"),
    ]


def test_group_sum_treats_zero_and_false_keys_as_missing(spark):
    df = table(
        spark,
        "id int, number int, flag boolean",
        [(1, 0, False), (2, None, None), (4, 7, True)],
    )
    assert collect_rows(summaries.group_sum(df, "number", {"ids": "id"}, "id")) == [
        ("7", 4),
        ("[missing]", 3),
    ]
    assert collect_rows(summaries.group_sum(df, "flag", {"ids": "id"}, "id")) == [
        ("[missing]", 3),
        ("true", 4),
    ]


def test_pivot_aggregations_and_totals_are_configurable(spark):
    df = table(
        spark,
        "region string, item string, sold int",
        [("E", "a", 1), ("E", "a", 3), ("W", "b", 5)],
    )
    aggregations = {"mean": summaries.statistic("mean", "sold")}
    assert collect_rows(
        summaries.pivot_table(df, ["region"], "item", ["a", "z"], aggregations)
    ) == [
        ("E", 2.0, None),
        ("W", None, None),
    ]
    assert collect_rows(summaries.pivot_table(df, ["item"], "sold", [1.5, 5.0])) == [
        ("a", 0, 0),
        ("b", 0, 1),
    ]
    region_totals_df = summaries.pivot_totals(
        df, "region", "item", aggregations, column_totals=False
    )
    assert {level for level, *_ in collect_rows(region_totals_df)} == {"cell", "region"}


def test_last_bin_is_capped_at_upper_bound(spark):
    df = table(spark, "x double", [(-0.1,), (0.0,), (9.9,), (10.0,), (None,)])
    bins_df = summaries.group_by_bins(df, "x", 0, 10, 4, [], {"rows": count("*")})
    assert collect_rows(bins_df) == [
        (0, None, 0, 1),
        (1, 0, 4, 1),
        (3, 8, 10, 1),
        (4, 10, None, 1),
    ]


def test_flag_top_bottom_handles_fractional_and_negative_values(spark):
    values = [-1e300, -0.5, 0.0, 1e-300, 2e-300, 2e-300, None]
    df = table(spark, "x double", [(value,) for value in values])
    flagged_df = flags.flag_top_bottom(
        df,
        "x",
        top=flags.TopBottomRule(1),
        low=flags.TopBottomRule(50, largest=False, percent=True),
    )
    assert collect_rows(flagged_df.filter("top"), "x") == [(2e-300,), (2e-300,)]
    assert collect_rows(flagged_df.filter("low"), "x") == [(-1e300,), (-0.5,), (0.0,)]


def test_single_value_has_full_data_bar_and_null_stddev(spark):
    df = table(spark, "x int", [(4,)])
    assert collect_rows(flags.add_scale_bands(df, "x", [3])) == [(4, 1.0, 3)]
    assert collect_rows(flags.flag_vs_average(df, "x", far=1)) == [
        (4, 4.0, None, "equal", False)
    ]


def test_flag_rules_are_evaluated_in_priority_order(spark):
    always_true = lit(True)
    flag_rules = [
        flags.FlagRule("c", always_true, priority=2),
        flags.FlagRule("b", always_true, True, 1),
        flags.FlagRule("a", always_true),
    ]
    assert collect_rows(
        flags.flag_rows(spark.range(1), flag_rules), "flags", "first_flag"
    ) == [("a,b", "a")]


def test_weeks_begin_on_sunday(spark):
    dates_df = table(
        spark,
        "day date",
        [(date(2025, 5, 31),), (date(2025, 6, 1),), (date(2025, 6, 8),)],
    )
    flagged_df = flags.flag_date_periods(dates_df, "day", date(2025, 6, 1))
    assert [row[-2:] for row in collect_rows(flagged_df)] == [
        ("last", "last"),
        ("this", "this"),
        ("next", "this"),
    ]


def test_custom_rules_accept_sql_expressions(spark):
    df = table(
        spark,
        "id int, low int, high int",
        [(1, 1, 2), (2, 3, 2), (3, None, 2), (4, 1, None)],
    )
    violations_df = rules.validate_rules(
        df, [rules.custom_rule("ordered", "low", "low <= high")], ["id"]
    )
    assert collect_rows(violations_df) == [
        (2, "low", "ordered", "3"),
        (4, "low", "ordered", "1"),
    ]
