from datetime import date, datetime

from fixledger import schemas
from fixledger.plans.dashboard import DIMENSIONS, build_dashboard, deadline_panels
from fixledger.queries import reports
from tests.support import collect_rows, table


def test_mixed_severity_issue_uses_severity_of_first_row(spark):
    def make_row(finding_id: int, issue_id: int, severity: str) -> dict:
        keys = {
            "prod_finding_id": finding_id,
            "finding_object_id": issue_id,
            "object_map_id": 1,
        }
        return {
            **keys,
            "risk_level": severity,
            "fixed": "N",
            "start_date": datetime(2025, 11, 1),
        }

    production_df = table(
        spark,
        schemas.PRODUCTION,
        [make_row(2, 1, "Critical"), make_row(1, 1, "Low"), make_row(3, 2, "Critical")],
    )
    panel_df = deadline_panels(production_df, date(2025, 12, 31)).filter(
        "dimension = 'severity'"
    )
    # After 60 days only the Critical issue is past its deadline.
    assert collect_rows(panel_df, "member", "open_issues", "overdue_issues") == [
        ("CRITICAL", 1, 1),
        ("LOW", 1, 0),
    ]


def test_severity_panel_matches_pivot_totals(spark, data_dir):
    panel_df = reports.deadline_panels(spark, data_dir).filter("dimension = 'severity'")
    open_issues = dict(collect_rows(panel_df, "member", "open_issues"))
    totals = (
        reports.pivot_host_severity(spark, data_dir)
        .groupBy()
        .sum(*map(str.lower, schemas.SEVERITIES))
        .first()
    )
    assert [open_issues[level.upper()] for level in schemas.SEVERITIES] == list(totals)


def test_dashboard_aggregates_all_issue_rows_per_dimension_member(spark):
    def make_row(issue_id: int | None, host_id: int, category: str, **tracking) -> dict:
        return {
            "finding_object_id": issue_id,
            "object_map_id": host_id,
            "finding_category": category,
            **tracking,
        }

    jan_1, jan_5, jan_11 = (date(2025, 1, day) for day in (1, 5, 11))
    rows = [
        make_row(
            1,
            1,
            "audit",
            fixed="y",
            assigned_to="Kim",
            priority_rank=4,
            start_date=jan_5,
            end_date=jan_11,
        ),
        *[
            make_row(
                1,
                1,
                "Backup",
                assigned_to="  ",
                exception="",
                priority_rank=7,
                start_date=jan_1,
            )
        ]
        * 2,
        make_row(
            2, 2, "Audit", fixed="Y", priority_rank=1, start_date=jan_5, end_date=jan_1
        ),
        make_row(None, 3, "Audit ", fixed="N", priority_rank=0),
    ]
    panels_df = build_dashboard(table(spark, schemas.REPORT, rows))
    assert collect_rows(panels_df.filter("dimension IN ('category', 'overall')")) == [
        ("category", "AUDIT", 2, 2, 2, 2, 0, 0, 0, 0, None, None, 1.0, 6.0),
        ("category", "AUDIT ", 1, 1, 0, 0, 0, 0, 0, 0, None, None, None, None),
        ("category", "BACKUP", 2, 1, 1, 0, 1, 1, 1, 1, 7, jan_1, 0.0, None),
        ("overall", None, 5, 3, 2, 1, 1, 1, 1, 0, 4, jan_1, 0.5, 10.0),
    ]
    totals = collect_rows(panels_df.groupBy("dimension").sum("finding_rows"))
    assert dict(totals) == dict.fromkeys(["overall", *DIMENSIONS], len(rows))


def test_empty_report_returns_overall_row(spark):
    assert collect_rows(build_dashboard(table(spark, schemas.REPORT, []))) == [
        ("overall", None, *[0] * 8, *[None] * 4)
    ]
