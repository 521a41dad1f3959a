"""Data quality audits that show which data is dropped between the inputs and the report, and why."""

from pyspark.sql import DataFrame, SparkSession

from fixledger.operators import (
    constraints,
    host_audits,
    object_map,
    ranking,
    staging,
    tracking,
)
from fixledger.plans import report
from fixledger.queries.defaults import HOME_DOMAIN, output_store, store_counts
from fixledger.sources.inputs import load_allowlist
from fixledger.sources.tables import read_table, table_path

TRACKING_LOSSES = "stg.tracking_losses"

REJECTED_TARGETS = "stg.rejected_targets"


def _read_raw_and_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_findings", spread=True), read_table(
        spark, data_dir, "object_map"
    )


def stage_counts(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Return row counts at nine points between the raw table and production."""
    return report.stage_counts(*_read_raw_and_map(spark, data_dir), domain_suffix)


def explode_findings(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Return all target-category pairs before filtering, to trace a finding through staging."""
    pairs = staging.build_target_category_pairs(
        *_read_raw_and_map(spark, data_dir), domain_suffix
    )
    return pairs.select(
        *staging.STAGING_ORDER, *staging.STAGED_VALUE_COLUMNS, "is_repeat"
    )


def rejected_targets(
    spark: SparkSession,
    data_dir: str,
    domain_suffix: str = HOME_DOMAIN,
    out: str | None = None,
) -> DataFrame:
    """Return the targets that staging drops, with the reason, and write them to a quarantine table."""
    rejected = staging.rejected_targets(
        *_read_raw_and_map(spark, data_dir), domain_suffix
    )
    return output_store(spark, out).replace(REJECTED_TARGETS, rejected)


def vanished_findings(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Return the raw findings that produce no report rows, with the reason."""
    return staging.find_dropped_findings(
        *_read_raw_and_map(spark, data_dir), domain_suffix
    ).select(
        "raw_finding_id",
        "assessment_id",
        "severity",
        "issue_name",
        "target_count",
        "category_count",
        "reason",
    )


def discover_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate host in the findings' targets, with its occurrence count."""
    return object_map.discover_objects(
        read_table(spark, data_dir, "raw_findings", spread=True)
    )


def allowlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hosts as tracked, pending registration, unapproved or never assessed."""
    reference_tables = (
        read_table(spark, data_dir, name) for name in ("allowlist", "object_map")
    )
    return host_audits.allowlist_coverage(
        discover_hosts(spark, data_dir), *reference_tables
    )


def allowlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed allow-list, flagging duplicate names and names that can never be linked."""
    return host_audits.audit_allowlist(
        load_allowlist(spark, table_path(data_dir, "allowlist"))
    )


def host_rule_conflicts(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Find hosts whose targets are parsed differently by discovery and linking, which can drop findings."""
    return host_audits.find_host_rule_conflicts(
        read_table(spark, data_dir, "raw_findings", spread=True), domain_suffix
    )


def suggest_host_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches for unapproved hosts that differ from an allow-listed name by one character."""
    return host_audits.suggest_host_matches(
        discover_hosts(spark, data_dir), read_table(spark, data_dir, "allowlist")
    )


def approx_hosts_per_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct host count per issue name, before linking."""
    return host_audits.approx_hosts_per_issue(
        read_table(spark, data_dir, "raw_findings", spread=True)
    )


def severity_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each severity's priority rank range, which determines the keys a tracking file must cover."""
    return ranking.rank_ranges(read_table(spark, data_dir, "staged_findings"))


def severity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues that are ranked too low, or unranked, because their first row is not the most severe."""
    return ranking.find_severity_conflicts(
        read_table(spark, data_dir, "staged_findings")
    )


def clean_tracking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return tracking rows with numeric keys, trimmed text and parsed dates, and store the data loss counts."""
    feed = read_table(spark, data_dir, "tracking_feed")
    store_counts(
        output_store(spark, out), TRACKING_LOSSES, tracking.count_cleaning_losses(feed)
    )
    return tracking.clean_tracking(feed)


def tracking_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each tracking file can be applied, and its invalid, duplicate and unmatched keys."""
    feed, staged = (
        read_table(spark, data_dir, name)
        for name in ("tracking_feed", "staged_findings")
    )
    return tracking.audit_tracking_files(feed, staged)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staging values that violate a production constraint."""
    staged, hosts = (
        read_table(spark, data_dir, name) for name in ("staged_findings", "object_map")
    )
    return constraints.check_constraints(staged, hosts)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hosts in the object map, and orphaned object map ids in the findings tables."""
    child_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("staged_findings", "prod_findings")
    }
    return constraints.find_key_violations(
        read_table(spark, data_dir, "object_map"), **child_tables
    )
