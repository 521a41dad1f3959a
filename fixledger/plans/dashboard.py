"""Dashboard metrics for remediation teams."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from fixledger.functions.dates import days_between
from fixledger.functions.expressions import (
    alias_columns,
    first_matching_label,
    make_struct,
)
from fixledger.functions.text import is_blank, is_one_of, upper
from fixledger.operators.graph import connected_components
from fixledger.operators.issues import (
    is_fixed,
    get_issues,
    report_columns,
    with_progress_columns,
)
from fixledger.operators.keys import dedup_first, join_lookup
from fixledger.operators.ordering import top_k, top_k_per_group
from fixledger.operators.staging import explode_registered_hosts
from fixledger.schemas import UNKNOWN_HOST
from fixledger.session import checkpoint, create_small_df

# Remediation deadlines, in days from an issue's start date.
URGENT_SEVERITIES = ("Critical", "High")
URGENT_DAYS = 30
NORMAL_DAYS = 90
# Maps each dashboard dimension to its grouping column in the report view.
DIMENSIONS = {
    "severity": "risk_level",
    "host": "normalized_object",
    "category": "finding_category",
    "finding": "finding_name",
    "assignee": "assigned_to",
    "effort": "level_of_effort",
    "exception": "exception",
}


def deadline_days() -> Column:
    """Return the remediation deadline in days for each row's severity."""
    return when(is_one_of("risk_level", URGENT_SEVERITIES), URGENT_DAYS).otherwise(
        NORMAL_DAYS
    )


def _explode_dimensions(rows: DataFrame, **members: Column) -> DataFrame:
    """Explode each row into one row per ``dimension``, with its value for that dimension in ``member``."""
    entries = array(
        *(
            make_struct(dimension=lit(name), member=member)
            for name, member in members.items()
        )
    )
    return rows.select(inline(entries), "*")


def remediation_summary(production: DataFrame) -> DataFrame:
    """Return total, fixed, open and excepted issue counts and mean days to fix by severity, host, category and assignee.

    Issues are deduplicated within each dimension member, keeping the first row.
    """
    issue_rows = production.dropna(subset="finding_object_id")
    exploded = _explode_dimensions(
        with_progress_columns(issue_rows).withColumn(
            "is_excepted", col("exception").isNotNull()
        ),
        severity=col("severity"),
        host=upper("normalized_object"),
        category=col("category"),
        assignee=upper("assigned_to"),
    )
    issues = dedup_first(
        exploded, ["dimension", "member", "finding_object_id"], ["prod_finding_id"]
    )
    return issues.groupBy("dimension", "member").agg(
        count("*").alias("issues"),
        count_if(~col("is_open")).alias("fixed_issues"),
        count_if("is_open").alias("open_issues"),
        count_if("is_excepted").alias("excepted_issues"),
        avg("fix_days").alias("mean_fix_days"),
    )


def build_dashboard(report: DataFrame) -> DataFrame:
    """Compute twelve measures from the report view per ``dimension`` and upper-cased ``member``, including null.

    'overall' has one null member, even for empty input. An issue's status is derived from all its rows within a member:
    it is fixed or unassigned if all rows are, excepted if any is, and spans their earliest start to their latest end.
    Rows without an issue number count only towards ``finding_rows`` and ``hosts``. With no rows to aggregate, counts
    are 0 and other measures are null.

    Rows are pre-aggregated per issue and per host before grouping by member, so no member has to fit in a single task.
    """
    members = {
        "overall": lit(None).cast("string"),
        **{name: upper(column) for name, column in DIMENSIONS.items()},
    }
    exploded = _explode_dimensions(report.withColumn("is_open", ~is_fixed()), **members)
    keys = ["dimension", "member"]
    hosts = exploded.groupBy(*keys, "object_map_id").agg(count("*").alias("host_rows"))
    issue_aggs = {
        "is_open": bool_or("is_open"),
        "is_excepted": bool_or(isnotnull("exception")),
        "is_unassigned": bool_and(is_blank("assigned_to")),
        "priority_rank": F.min("priority_rank"),
        "start_date": F.min("start_date"),
        "end_date": F.max("end_date"),
    }
    issues = (
        exploded.dropna(subset="finding_object_id")
        .groupBy(*keys, "finding_object_id")
        .agg(*alias_columns(issue_aggs))
    )
    overall_row = create_small_df(
        report.sparkSession, [("overall",)], "dimension string"
    )
    combined = issues.unionByName(hosts, allowMissingColumns=True).unionByName(
        overall_row, allowMissingColumns=True
    )

    is_open = col("is_open")
    span_days = days_between("start_date", "end_date")
    measures = {
        "finding_rows": coalesce(F.sum("host_rows"), lit(0)),
        "hosts": count("object_map_id"),
        "issues": count("finding_object_id"),
        "fixed_issues": count_if(~is_open),
        "open_issues": count_if(is_open),
        "excepted_issues": count_if("is_excepted"),
        "started_open_issues": count_if(is_open & isnotnull("start_date")),
        "unassigned_open_issues": count_if(is_open & col("is_unassigned")),
        "best_open_rank": F.min(when(is_open, col("priority_rank"))),
        "oldest_open_start": F.min(when(is_open, col("start_date"))),
        "fixed_share": try_divide(count_if(~is_open), count("finding_object_id")),
        "mean_fix_days": avg(when(span_days >= 0, span_days)),
    }
    return combined.groupBy(*keys).agg(*alias_columns(measures))


def deadline_panels(production: DataFrame, as_of: date) -> DataFrame:
    """Summarize issue status and overdue counts as of a date, with one row per ``dimension`` and ``member``.

    As in the other reports, an issue takes the values of its first row. An unfixed issue is waived if it has an
    exception, otherwise in progress if it has a start date, otherwise not started. 'overall' holds the grand totals.
    The other dimensions sum to those totals, except 'category', where an issue counts once in each of its categories.
    """
    members = {
        "month_finished": trunc("end_date", "month").cast("string"),
        "severity": col("severity"),
        "host": upper("normalized_object"),
        "finding": upper("finding_name"),
        "assignee": col("assignee"),
        "effort": upper("level_of_effort"),
        "exception": upper("exception"),
    }
    state_rules = {
        "fixed": ~col("is_open"),
        "waived": ~is_blank("exception"),
        "in_progress": isnotnull("start_date"),
    }
    progress_exprs = {
        "state": first_matching_label(state_rules, "not_started"),
        "age_days": days_between("start_date", lit(as_of)),
        "allowed_days": deadline_days(),
    }
    report = production.selectExpr("prod_finding_id", *report_columns())
    issue_columns = ["finding_object_id", "object_map_id", "priority_rank", "fix_days"]
    issues = checkpoint(
        get_issues(report).select(
            *issue_columns, *alias_columns(members | progress_exprs)
        )
    )
    issue_rows = with_progress_columns(report).dropna(subset="finding_object_id")
    categories = issue_rows.selectExpr(
        "finding_object_id", "'category' AS dimension", "category AS member"
    )
    exploded = _explode_dimensions(
        issues, overall=lit("ALL"), **{name: col(name) for name in members}
    ).unionByName(join_lookup(categories.distinct(), issues, ["finding_object_id"]))
    state = col("state")
    is_active = state.isin("in_progress", "not_started")
    measures = {
        "issues": count("*"),
        "hosts": count_distinct("object_map_id"),
        "fixed_issues": count_if(state == "fixed"),
        "open_issues": count_if(state != "fixed"),
        **{
            f"{name}_issues": count_if(state == name)
            for name in ("waived", "in_progress", "not_started")
        },
        "overdue_issues": count_if(is_active & (col("age_days") > col("allowed_days"))),
        "fixed_share": count_if(state == "fixed") / count("*"),
        "mean_fix_days": avg(when(state == "fixed", col("fix_days"))),
        "mean_open_days": avg(when(is_active, col("age_days"))),
        "next_rank": F.min(when(is_active, col("priority_rank"))),
    }
    return exploded.groupBy("dimension", "member").agg(*alias_columns(measures))


def backlog_burndown(
    production: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the issues started, finished and still in progress per severity and calendar day.

    Start and end events are pre-aggregated per day, and the running total is computed over those counts.
    Events outside the period are clamped to the day before or the day after it.
    """
    day_before = lit(first_day - timedelta(days=1))
    day_after = lit(last_day + timedelta(days=1))

    def make_event(column: str, is_start: bool) -> Column:
        day = least(
            greatest(coalesce(col(column).cast("date"), day_after), day_before),
            day_after,
        )
        return make_struct(day=day, is_start=lit(is_start))

    started = get_issues(production).filter(
        col("start_date").isNotNull() & (coalesce("span_days", lit(0)) >= 0)
    )
    counts = make_struct(
        started=count_if("is_start"), finished=count_if(~col("is_start"))
    )
    daily_counts = col("days")[col("calendar_day")]
    running_window = Window.partitionBy("severity").orderBy("calendar_day")
    return (
        started.select(
            "severity",
            inline(
                array(make_event("start_date", True), make_event("end_date", False))
            ),
        )
        .groupBy("severity", "day")
        .agg(counts.alias("counts"))
        .groupBy("severity")
        .agg(map_from_entries(collect_list(struct("day", "counts"))).alias("days"))
        .select(explode(sequence(day_before, lit(last_day))).alias("calendar_day"), "*")
        .withColumns(
            {
                name: coalesce(daily_counts[name], lit(0))
                for name in ("started", "finished")
            }
        )
        .drop("days")
        .withColumn(
            "in_progress", F.sum(col("started") - col("finished")).over(running_window)
        )
        .filter(col("calendar_day") > day_before)
    )


def assignee_work_queue(
    production: DataFrame, as_of: date, length: int = 10
) -> DataFrame:
    """Return each assignee's highest-priority open issues without an exception, and their total queue length."""
    pending = get_issues(production).filter(col("is_open") & col("exception").isNull())
    columns = [
        "finding_object_id",
        "normalized_object",
        "finding_name",
        "risk_level",
        "priority_rank",
    ]
    days_open = days_between("start_date", lit(as_of)).alias("days_open")
    pending = checkpoint(pending.select("assignee", *columns, days_open))
    priority_order = [col("priority_rank").asc_nulls_last(), "finding_object_id"]
    top_issues = top_k_per_group(
        pending, ["assignee"], priority_order, length, "queue_position"
    )
    queue_lengths = pending.groupBy("assignee").agg(count("*").alias("queue_length"))
    return top_issues.join(queue_lengths, "assignee").select(
        "assignee", "queue_position", *columns, "days_open", "queue_length"
    )


def exception_register(production: DataFrame) -> DataFrame:
    """Summarize waived issues by exception kind and severity, counting those missing notes or proof."""
    missing_flags = {
        "no_notes": is_blank("exception_notes"),
        "no_proof": is_blank("exception_proof"),
    }
    waived = get_issues(production.withColumns(missing_flags)).filter(
        ~is_blank("exception")
    )
    return waived.groupBy(upper("exception").alias("exception_kind"), "severity").agg(
        count("*").alias("issues"),
        count_if("is_open").alias("open_issues"),
        count_distinct("object_map_id").alias("hosts"),
        count_if("no_notes").alias("without_notes"),
        count_if("no_proof").alias("without_proof"),
        F.min("start_date").cast("date").alias("oldest_start"),
    )


def top_open_findings(production: DataFrame, length: int = 25) -> DataFrame:
    """Return the finding names open on the most hosts, where a fleet-wide fix has the greatest impact."""
    findings = (
        with_progress_columns(production)
        .filter("is_open")
        .groupBy(upper("finding_name").alias("finding_key"))
        .agg(
            count_distinct("object_map_id").alias("open_hosts"),
            F.min("priority_rank").alias("best_rank"),
        )
    )
    top_findings = top_k(
        findings, [desc("open_hosts"), "finding_key"], length, "list_position"
    )
    return top_findings.select(
        "finding_key", "list_position", "open_hosts", "best_rank"
    )


def fix_time_percentiles(production: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of days to fix, per severity and for 'all'.

    Percentiles are approximate: a mergeable sketch returns observed values within 0.05% of the target rank.
    """
    percentiles = (50, 90, 99)
    quantiles = percentile_approx("fix_days", [pct / 100 for pct in percentiles], 2_000)
    return (
        get_issues(production)
        .filter(col("fix_days").isNotNull())
        .select(explode(array("severity", lit("all"))).alias("severity"), "fix_days")
        .groupBy("severity")
        .agg(
            count("*").alias("issues"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def host_change_groups(
    raw: DataFrame, object_map: DataFrame, domain_suffix: str | None
) -> DataFrame:
    """Group hosts connected directly or transitively by shared Critical findings, for joint change windows.

    Each finding adds an edge from each of its hosts to the one with the lowest map id, which avoids generating all pairs.
    ``group_id`` is the lowest map id in the connected component.
    """
    critical = explode_registered_hosts(
        raw.filter(is_one_of("severity", ["Critical"])), object_map, domain_suffix
    )
    known_hosts = critical.filter(~is_one_of("normalized_object", [UNKNOWN_HOST]))
    min_map_id = F.min("object_map_id").over(Window.partitionBy("raw_finding_id"))
    edges = checkpoint(
        known_hosts.select(
            "object_map_id", "normalized_object", min_map_id.alias("partner")
        ).distinct()
    )
    components = connected_components(edges, "object_map_id", "partner")
    hosts = join_lookup(
        edges.drop("partner").distinct(), components, {"node": "object_map_id"}
    )
    hosts = hosts.withColumn("group_id", coalesce("root", "object_map_id")).drop("root")
    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    return join_lookup(hosts, group_sizes, {"root": "group_id"}).fillna(1, "group_size")
