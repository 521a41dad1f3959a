"""Test every query against the delivered dataset, edge cases and empty tables.

Each result is checked against a SQL reference, a brute-force implementation, or expected invariants.
"""

import os
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fixledger.queries import sql
from fixledger.queries.catalog import all_queries
from fixledger.schemas import FINDING_COLUMNS, TRACKING_FEED
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables, write_data_folder
from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tests.test_trends import numpy_fitted_values

QUERIES = all_queries()
SQL_REFERENCE_QUERIES = [name for name in QUERIES if name in sql.names()]
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


class QueryRunner:
    """Run the selected queries on one data folder concurrently, since small jobs leave most cores idle."""

    def __init__(self, spark, folder: str, pool: ThreadPoolExecutor, names: list[str]):
        def execute(name: str) -> QueryResult:
            df = QUERIES[name](spark, folder)
            return QueryResult(df.columns, collect_rows(df))

        self.folder = folder
        self._results = {name: pool.submit(execute, name) for name in names}

    def __getitem__(self, name: str) -> QueryResult:
        return self._results.pop(name).result()

    def sql(self, text: str) -> list[tuple]:
        return connect_duckdb(self.folder).sql(sql.expand_references(text)).fetchall()


@pytest.fixture(scope="module", params=["delivered", "awkward", "empty"])
def run(request, spark, data_dir, tmp_path_factory):
    synthetic_data = {
        "awkward": generate_edge_case_tables(int(os.environ.get("TEST_SEED", 1))),
        "empty": {"allowlist": [{"server_name": "SQL01"}]},
    }
    dataset = request.param
    folder = (
        write_data_folder(tmp_path_factory.mktemp(dataset), synthetic_data[dataset])
        if dataset in synthetic_data
        else data_dir
    )
    selected_tests = " ".join(
        item.name for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield QueryRunner(
            spark, folder, pool, [name for name in QUERIES if name in selected_tests]
        )
        pool.shutdown(cancel_futures=True)


def test_every_query_is_covered():
    matches_per_test = (
        [name for name in QUERIES if test.startswith(f"test_{name}_")]
        for test in globals()
    )
    individually_tested = [max(names, key=len) for names in matches_per_test if names]
    assert sorted(
        SQL_REFERENCE_QUERIES + BRUTE_FORCE_QUERIES + individually_tested
    ) == sorted(QUERIES)


@pytest.mark.parametrize("name", SQL_REFERENCE_QUERIES)
def test_matches_sql_reference(run, name):
    expected = connect_duckdb(run.folder).sql(sql.render_statement(name))
    result = run[name]
    assert result.columns == expected.columns
    assert_same_rows(result.rows, expected.fetchall())


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_brute_force(run, name):
    assert_same_rows(run[name].rows, getattr(brute_force, name)(run.folder))


def _with_raw_findings(folder: str, findings: list[tuple]):
    """Connect to DuckDB and replace raw_findings with the last twelve values of each finding, with IDs from 1."""
    columns = {"raw_finding_id": pa.array(range(1, len(findings) + 1), pa.int64())}
    for index, name in enumerate(FINDING_COLUMNS, -len(FINDING_COLUMNS)):
        columns[name] = pa.array(
            [finding[index] or None for finding in findings], pa.string()
        )
    connection = connect_duckdb(folder)
    connection.from_arrow(pa.table(columns)).create_view("raw_findings")
    return connection


def test_assessment_full_run_matches_chained_steps(run):
    connection = _with_raw_findings(
        run.folder, list(brute_force.clean_workbooks(run.folder))
    )
    assert_same_rows(
        run["assessment_full_run"].rows,
        connection.sql(sql.render_statement("resume_stopped_run")).fetchall(),
    )


def test_strict_full_run_stops_once_per_rejection_reason(run):
    findings = list(brute_force.clean_workbooks(run.folder))
    connection = _with_raw_findings(run.folder, findings)

    def fetch_counts(text: str) -> tuple:
        return connection.sql(sql.expand_references(text)).fetchall()[0]

    connection.sql(
        f"CREATE TABLE extended AS {sql.render_statement('extend_object_map')}"
    )
    connection.sql("FROM extended").create_view("object_map")
    count_exprs = (
        "count(*), count(DISTINCT finding_object_id), count(*) FILTER (fixed = 'Y')"
    )
    published_counts = fetch_counts(f"SELECT {count_exprs} FROM @resume_stopped_run")
    staged_count, host_count, initial_prod_count, rejected_file_count = fetch_counts("""
        SELECT (SELECT count(*) FROM @stage_findings), (SELECT count(*) FROM extended),
               (SELECT count(*) FROM prod_findings), (SELECT count(*) FROM @tracking_file_audit WHERE NOT accepted)
    """)
    bad_workbook_count = sum(
        row[2] != "ok" for row in brute_force.workbook_intake_audit(run.folder)
    )
    stops_by_step = {
        1: ("bad_workbook", bad_workbook_count, 0),
        6: ("repeated_key", rejected_file_count, staged_count),
    }
    stops_by_step[7] = "bad_row", staged_count - published_counts[0], initial_prod_count

    expected, attempt = [], 1
    for step, row_count in enumerate(
        [
            len(findings),
            len(findings),
            host_count,
            staged_count,
            staged_count,
            staged_count,
            published_counts[0],
        ],
        1,
    ):
        if step in stops_by_step and stops_by_step[step][1]:
            expected.append(
                (attempt, step, "stopped", *stops_by_step[step], initial_prod_count)
            )
            attempt += 1
        expected.append(
            (
                attempt,
                step,
                "done",
                None,
                0,
                row_count,
                row_count if step == 7 else initial_prod_count,
            )
        )
    result = run["strict_full_run"].rows
    assert [(*row[:6], row[8]) for row in result] == expected
    assert result[-1][5:8] == published_counts
    assert all((row[6] is None) == (row[7] is None) == (row[1] < 5) for row in result)


def test_collect_tracking_sheets_applies_sheets_like_tracking_files(run):
    schema = (
        to_arrow_schema(TRACKING_FEED)
        .append(pa.field("book", pa.int64()))
        .append(pa.field("sheet", pa.string()))
    )
    connection = connect_duckdb(run.folder)
    feed = list(brute_force.tracking_sheet_feed(run.folder))
    connection.from_arrow(pa.Table.from_pylist(feed, schema)).create_view(
        "tracking_feed"
    )
    expected_sql = """
        WITH sources AS (
            SELECT finding_object_id::BIGINT AS finding_object_id, max_by(book, feed_id), max_by(sheet, feed_id)
            FROM tracking_feed JOIN @tracking_file_audit USING (feed_id)
            WHERE accepted AND regexp_full_match(finding_object_id, '[0-9]{1,18}') GROUP BY ALL
        )
        SELECT * FROM @apply_tracking LEFT JOIN sources USING (finding_object_id)
    """
    assert_same_rows(
        run["collect_tracking_sheets"].rows,
        connection.sql(sql.expand_references(expected_sql)).fetchall(),
    )


def test_stream_ingest_files_matches_batch_result(run):
    findings = brute_force.csv_findings(run.folder)
    rows = run["stream_ingest_files"].rows
    host_counts_sql = """
        WITH extended AS MATERIALIZED @extend_object_map
        SELECT raw_finding_id, count(DISTINCT host) FROM @host_mentions
        WHERE host IN (WITH object_map AS (FROM extended) FROM @registered_hosts) GROUP BY ALL
    """
    host_counts = dict(
        _with_raw_findings(run.folder, findings)
        .sql(sql.expand_references(host_counts_sql))
        .fetchall()
    )
    expected = [
        (*finding, host_counts.get(finding_id, 0))
        for finding_id, finding in enumerate(findings, 1)
    ]
    assert_same_rows([row[:2] + row[3:] for row in rows], expected)
    assert sorted(row[2] for row in rows) == list(range(1, len(rows) + 1))
    assert all(
        row[2] < next_row[2]
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )


def test_assignee_workbooks_contain_all_rows_in_order(run):
    manifest = run["assignee_workbooks"].rows
    groups = run.sql("""
        SELECT assignee, list(prod_finding_id ORDER BY priority_rank NULLS LAST, prod_finding_id),
               list(nullif(notes, '') ORDER BY priority_rank NULLS LAST, prod_finding_id)
        FROM @production_rows GROUP BY ALL ORDER BY assignee
    """)
    assert [row[:5] for row in manifest] == [
        (name, 1, len(ids), ids[0], ids[-1]) for name, ids, _ in groups
    ]
    assert len({os.path.dirname(row[5]) for row in manifest}) <= 1
    for (*_, path), (_, _, notes) in zip(manifest, groups):
        with open(path.removeprefix("file:"), "rb") as file:
            [sheet] = brute_force.read_workbook(0, file.read())
        assert [sheet.text(row, 12) for row in range(1, sheet.last_row + 1)] == [
            "notes",
            *notes,
        ]


def test_host_change_groups_match_connected_components(run):
    findings = run.sql("""
        SELECT list((object_map_id, normalized_object)) FROM @stage_findings
        WHERE upper(risk_level) = 'CRITICAL' AND normalized_object <> 'UNKNOWN' GROUP BY raw_finding_id
    """)
    groups: list[set] = []
    for (hosts,) in findings:
        merged = set(hosts).union(
            *(group for group in groups if not group.isdisjoint(hosts))
        )
        groups = [merged, *(group for group in groups if group.isdisjoint(hosts))]
    expected = [
        (*host, min(group)[0], len(group)) for group in groups for host in group
    ]
    assert_same_rows(run["host_change_groups"].rows, expected)


def test_backlog_trend_curves_match_numpy(run):
    host_series = run.sql("""
        SELECT object_map_id, list(snapshot_date ORDER BY snapshot_date), list(open_issues ORDER BY snapshot_date)
        FROM @open_issue_series GROUP BY ALL
    """)
    expected = []
    for host, dates, y in host_series:
        x = list(range(1, len(y) + 1))
        fits = [
            numpy_fitted_values(x, y, 2),
            numpy_fitted_values(x, y, 1, log_x=True),
            numpy_fitted_values(x, y, 1, log_y=True),
            numpy_fitted_values(x, y, 1, True, True),
        ]
        moving_averages = [
            None,
            *((previous + current) / 2 for previous, current in zip(y, y[1:])),
        ]
        expected += [
            (host, *point) for point in zip(dates, x, y, *fits, moving_averages)
        ]
    assert_same_rows(run["backlog_trend_curves"].rows, expected)


def test_approx_hosts_per_issue_is_within_tolerance(run):
    exact = run.sql("""
        SELECT upper(issue_name) AS name, count(DISTINCT raw_finding_id), count(DISTINCT host)
        FROM raw_findings LEFT JOIN @host_mentions USING (raw_finding_id)
        WHERE name IS NOT NULL GROUP BY ALL ORDER BY name
    """)
    for (*actual, estimate), (*expected, host_count) in zip(
        run["approx_hosts_per_issue"].rows, exact, strict=True
    ):
        assert actual == expected
        assert abs(estimate - host_count) <= max(0.05 * host_count, 2) and (
            estimate == 0
        ) == (host_count == 0)


def test_approx_fix_time_percentiles_are_within_tolerance(run):
    exact = run.sql("""
        SELECT coalesce(severity, 'all') AS name, list(fix_days) FROM @production_issues
        WHERE fix_days IS NOT NULL GROUP BY ROLLUP (severity) HAVING count(*) > 0 ORDER BY name
    """)
    for (name, issue_count, *estimates), (group, days) in zip(
        run["approx_fix_time_percentiles"].rows, exact, strict=True
    ):
        assert (name, issue_count) == (group, len(days))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in days
            assert np.mean(np.array(days) <= estimate) >= quantile - 0.005
            assert np.mean(np.array(days) < estimate) <= quantile + 0.005


def test_predict_severity_meets_majority_class_baseline(run):
    rows = run["predict_severity"].rows
    findings = run.sql("""
        SELECT raw_finding_id, upper(issue_name), list_position(@severity_levels, upper(severity))
        FROM raw_findings ORDER BY raw_finding_id
    """)
    labels = [None, "CRITICAL", "HIGH", "MEDIUM", "LOW", "INFORMATIONAL"]
    scoring_rows = [
        (id, name, level) for id, name, level in findings if not level or id % 5 == 0
    ]
    expected = [
        (id, "holdout" if level else "unlabelled", labels[level or 0])
        for id, _, level in scoring_rows
    ]
    assert [row[:3] for row in rows] == expected
    assert all(
        predicted in labels[1:] and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )

    label_counts = defaultdict(Counter)
    for id, name, level in findings:
        for key in {name, None} if level and id % 5 else ():
            label_counts[key][level] += 1
    majority_class = {
        name: max(sorted(counts), key=counts.get)
        for name, counts in label_counts.items()
    }
    baseline_hits = [
        majority_class.get(name, majority_class[None]) == level
        for _, name, level in scoring_rows
        if level
    ]
    if len(baseline_hits) >= 200:
        assert np.mean([row[2] == row[3] for row in rows if row[2]]) >= np.mean(
            baseline_hits
        )


def test_predict_fix_days_meets_median_baseline(run):
    rows = run["predict_fix_days"].rows
    baseline_rows = run.sql("""
        WITH issues AS (SELECT *, [severity, upper(level_of_effort)] AS kind FROM @production_issues),
        training AS (FROM issues WHERE fix_days IS NOT NULL AND finding_object_id % 5 <> 0)
        SELECT finding_object_id, if(end_date IS NULL, 'unfinished', 'holdout'), fix_days,
               coalesce((SELECT median(fix_days) FROM training WHERE kind = i.kind),
                        (SELECT median(fix_days) FROM training))
        FROM issues i WHERE end_date IS NULL OR fix_days IS NOT NULL AND finding_object_id % 5 = 0 ORDER BY 1
    """)
    assert [row[:3] for row in rows] == [row[:3] for row in baseline_rows]
    assert all(0 <= row[3] < np.inf for row in rows)
    errors, baseline_errors = (
        [abs(row[3] - row[2]) for row in table if row[2] is not None]
        for table in (rows, baseline_rows)
    )
    if len(errors) >= 200:
        assert np.mean(errors) <= 1.05 * np.mean(baseline_errors)


def test_cluster_host_profiles_assigns_hosts_to_nearest_centroid(run):
    rows = run["cluster_host_profiles"].rows
    hosts = run.sql(
        "SELECT object_map_id, list(upper(finding_category)) FROM prod_findings GROUP BY ALL ORDER BY 1"
    )
    assert [row[:2] for row in rows] == [
        (host, len(host_categories)) for host, host_categories in hosts
    ]
    if not hosts:
        return
    categories = {
        category for _, host_categories in hosts for category in host_categories
    }
    profiles = np.array(
        [
            [
                host_categories.count(category) / len(host_categories)
                for category in categories
            ]
            for _, host_categories in hosts
        ]
    )
    clusters = np.array([row[2] - 1 for row in rows])
    distinct_count = len(np.unique(profiles, axis=0))
    assert list(dict.fromkeys(clusters)) == list(range(min(5, distinct_count)))
    assert len(set(zip(map(tuple, profiles), clusters))) == distinct_count
    centroids = np.array(
        [
            profiles[clusters == cluster].mean(axis=0)
            for cluster in range(clusters.max() + 1)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert np.allclose(assigned_distances, [row[3] for row in rows], rtol=0, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
