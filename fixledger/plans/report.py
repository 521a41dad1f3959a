"""Build the ranked report directly from its inputs, for analysis without a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    when,
)

from fixledger.functions.expressions import (
    alias_columns,
    global_aggregates,
    make_struct,
)
from fixledger.functions.hosts import IGNORE_WORDS, in_domain, qualified_host
from fixledger.operators import staging, tracking
from fixledger.operators.columns import require_columns
from fixledger.operators.constraints import production_rules
from fixledger.operators.issues import report_view
from fixledger.operators.keys import join_lookup
from fixledger.operators.object_map import extend_object_map, build_object_map
from fixledger.operators.ranking import issue_key, rank_issues
from fixledger.operators.rules import violates_any
from fixledger.schemas import STAGING, TRACKING_COLUMNS
from fixledger.session import materialize


def findings_report(
    raw_df: DataFrame,
    allowlist_df: DataFrame,
    feed_df: DataFrame | None = None,
    object_map_df: DataFrame | None = None,
    domain_suffix: str | None = None,
    ignore_words: Sequence[str] = IGNORE_WORDS,
) -> DataFrame:
    """Return ranked findings with their host and fix status, in the report view's schema.

    Hosts are registered in ``object_map_df``, or in a new map. Constraints are not checked, so the result
    includes rows that could not be published.
    """
    require_columns(raw_df, staging.SOURCE_COLUMNS, "the raw findings")
    require_columns(allowlist_df, ["server_name"], "the allow-list")
    tracking_state = (
        None
        if feed_df is None
        else tracking.build_tracking_state(
            feed_df, tracking.find_rejected_feeds(feed_df)
        )
    )
    if object_map_df is None:
        hosts_df = build_object_map(raw_df, allowlist_df, ignore_words)
    else:
        require_columns(
            object_map_df, ["object_map_id", "object_name"], "the object map"
        )
        hosts_df = extend_object_map(object_map_df, raw_df, allowlist_df, ignore_words)

    hosts_df = materialize(hosts_df, "object-map")
    staged_df = materialize(
        staging.filter_staged_pairs(
            staging.build_target_category_pairs(raw_df, hosts_df, domain_suffix)
        ),
        "staged",
    )
    # Apply tracking at the issue level so the much larger staged table is joined only once.
    null_tracking_columns = {
        name: lit(None).cast(STAGING[name].dataType) for name in TRACKING_COLUMNS
    }
    issues_df = rank_issues(staged_df, ["raw_finding_id", "target_pos"]).withColumns(
        null_tracking_columns
    )
    if tracking_state is not None:
        issues_df = tracking.apply_tracking(issues_df, tracking_state)
    return report_view(
        tracking.sync_fixed_flag(join_lookup(staged_df, issues_df, issue_key()))
    )


def stage_counts(
    raw_df: DataFrame, object_map_df: DataFrame, domain_suffix: str | None
) -> DataFrame:
    """Return the ``row_count`` at each pipeline ``stage``, in order from raw to publishable."""
    pairs_df = staging.build_target_category_pairs(raw_df, object_map_df, domain_suffix)
    is_staged = staging.is_staged()
    count_exprs = {
        **staging.pair_counts(),
        "suffix_stripped": count_if(
            in_domain(qualified_host("impacted_objects"), domain_suffix)
        ),
        "staged": count_if(is_staged),
        "publishable": count_if(
            is_staged & ~violates_any(production_rules(pairs_df.columns))
        ),
    }
    has_severity = min_by(
        col("risk_level").isNotNull(), when(is_staged, col("raw_finding_id"))
    )
    ranked_count = when(
        has_severity & col("finding_key").isNotNull(), count_exprs["staged"]
    )
    issues_df = (
        pairs_df.withColumns(issue_key())
        .groupBy(*issue_key())
        .agg(*alias_columns({**count_exprs, "ranked": ranked_count}))
    )
    totals_df = issues_df.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in (*count_exprs, "ranked")
        )
    )
    totals_df = totals_df.withColumns(
        {
            "raw": global_aggregates(raw_df, rows=count("*"))["rows"],
            "duplicates_removed": col("linked") - col("staged"),
        }
    )
    stages = (
        "raw",
        "exploded",
        "suffix_stripped",
        "rejected",
        "linked",
        "duplicates_removed",
        "staged",
        "ranked",
        "publishable",
    )
    structs = [
        make_struct(stage=lit(name), stage_no=lit(stage_no), row_count=name)
        for stage_no, name in enumerate(stages, 1)
    ]
    return totals_df.select(inline(array(*structs)))
