"""Transform raw findings into one row per finding, host and category.

Splitting and duplicate detection happen within each raw row, so only the join to the object map
can require a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    transform,
    trim,
    when,
)

from fixledger.functions.expressions import (
    first_matching_label,
    is_duplicate_at,
    duplicate_flags,
)
from fixledger.functions.hosts import (
    invalid_host_reason,
    normalize_host,
    qualified_host,
    strip_domain,
)
from fixledger.functions.text import count_delimited_values, is_blank, upper
from fixledger.operators.blocks import (
    BLOCK_COLUMN,
    get_block_id,
    estimate_block_partitions,
    join_blocks,
    add_row_numbers_by_block,
)
from fixledger.operators.columns import (
    AuditStamp,
    conform_to_schema,
    explode_delimited,
    with_audit_columns,
)
from fixledger.operators.keys import join_lookup
from fixledger.schemas import STAGING

# The raw columns that staging reads. The others stay in the raw layer.
SOURCE_COLUMNS = (
    "raw_finding_id",
    "category",
    "severity",
    "issue_name",
    "affected_targets",
)

# Sort order of staged rows: load order, then position within the delimited fields.
STAGING_ORDER = ("raw_finding_id", "target_pos", "category_pos")

# The value columns staged for each (host, category) pair.
STAGED_VALUE_COLUMNS = (
    "normalized_object",
    "object_map_id",
    "finding_name",
    "finding_category",
    "risk_level",
    "impacted_objects",
)


def build_host_lookup(object_map: DataFrame) -> DataFrame:
    """Build a lookup from each valid, upper-cased host name in the map to its lowest id.

    Validating once per host here avoids validating every target. Invalid names get a null id instead of
    being filtered by name, because Spark would propagate that filter to the other side of the join.
    """
    hosts = object_map.withColumn("normalized_object", upper("object_name"))
    valid_id = when(
        invalid_host_reason("normalized_object").isNull(), col("object_map_id")
    )
    return (
        hosts.groupBy("normalized_object")
        .agg(F.min(valid_id).alias("object_map_id"))
        .dropna(subset="object_map_id")
    )


def link_objects(df: DataFrame, object_map: DataFrame) -> DataFrame:
    """Add the ``object_map_id`` of each row's ``normalized_object``; null if invalid or unregistered."""
    return join_lookup(df, build_host_lookup(object_map), ["normalized_object"])


def filter_mapped(df: DataFrame, object_map: DataFrame) -> DataFrame:
    """Keep the rows that match a registered host and add its ``object_map_id``."""
    return join_lookup(
        df, build_host_lookup(object_map), ["normalized_object"], "inner"
    )


def explode_targets(raw: DataFrame, domain_suffix: str | None) -> DataFrame:
    """Explode each finding into one row per target, with its ``target_pos`` and ``normalized_object``."""
    targets = explode_delimited(raw, "affected_targets", "target").drop(
        "affected_targets"
    )
    return targets.withColumn(
        "normalized_object", normalize_host("target", domain_suffix)
    )


def explode_registered_hosts(
    raw: DataFrame, object_map: DataFrame, domain_suffix: str | None
) -> DataFrame:
    """Return one row per finding and host that reaches staging, for jobs that do not need categories."""
    return filter_mapped(explode_hosts(raw, domain_suffix), object_map)


def explode_hosts(raw: DataFrame, domain_suffix: str | None) -> DataFrame:
    """Explode each categorized finding into one row per distinct ``normalized_object``, registered or not."""
    host_names = transform(
        split("affected_targets", ";"),
        lambda target: normalize_host(target, domain_suffix),
    )
    hosts = raw.filter(count_delimited_values("category") > 0).withColumn(
        "normalized_object", explode(array_distinct(host_names))
    )
    return hosts.drop("affected_targets")


def _normalize_targets(raw: DataFrame, domain_suffix: str | None) -> DataFrame:
    host_names = transform(
        "targets", lambda target: when(~is_blank(target), qualified_host(target))
    )
    categories = transform(
        split(upper("category"), ";"), lambda category: trim(category)
    )
    duplicate_flag_columns = {
        "host_repeats": when(size("names") > 1, duplicate_flags(col("names"))),
        "category_repeats": when(
            col("category").contains(";"), duplicate_flags(categories)
        ),
    }
    return (
        raw.select(*SOURCE_COLUMNS, split("affected_targets", ";").alias("targets"))
        .withColumn(
            "names",
            transform(host_names, lambda name: strip_domain(name, domain_suffix)),
        )
        .withColumns(duplicate_flag_columns)
        .select("*", posexplode_outer("names").alias("index", "normalized_object"))
        .dropna(subset="normalized_object")
        .select(
            "raw_finding_id",
            (col("index") + 1).alias("target_pos"),
            "normalized_object",
            col("issue_name").alias("finding_name"),
            col("severity").alias("risk_level"),
            trim(get("targets", "index")).alias("impacted_objects"),
            is_duplicate_at("host_repeats", col("index")).alias("is_repeat"),
            "category",
            "category_repeats",
        )
    )


def _link_targets_by_block(
    raw: DataFrame, object_map: DataFrame, domain_suffix: str | None
) -> DataFrame:
    """Repartition findings by block before exploding them, then join each block to the hosts it references."""
    block_id = get_block_id("raw_finding_id")
    num_partitions = estimate_block_partitions(raw)
    block_hosts = (
        _normalize_targets(raw, domain_suffix)
        .select(block_id.alias(BLOCK_COLUMN), "normalized_object")
        .distinct()
    )
    mapped_hosts = filter_mapped(block_hosts, object_map).repartition(
        num_partitions, BLOCK_COLUMN
    )
    targets = _normalize_targets(
        raw.select(*SOURCE_COLUMNS).repartition(num_partitions, block_id), domain_suffix
    )
    return join_blocks(
        targets,
        "raw_finding_id",
        mapped_hosts,
        {"normalized_object": "normalized_object"},
    )


def link_targets(
    raw: DataFrame,
    object_map: DataFrame,
    domain_suffix: str | None,
    fallback_id: int | None = None,
    by_block: bool = False,
) -> DataFrame:
    """Return each finding's targets, normalized once, with their ``object_map_id`` (null if rejected).

    With ``fallback_id``, valid but unregistered hosts get that id and are flagged ``is_fallback``. ``by_block``
    co-locates adjacent findings, so the join and the row numbering share one shuffle; see ``join_blocks``.
    """
    if by_block:
        linked = _link_targets_by_block(raw, object_map, domain_suffix)
    else:
        linked = link_objects(_normalize_targets(raw, domain_suffix), object_map)
    if fallback_id is None:
        return linked
    is_fallback = (
        col("object_map_id").isNull()
        & invalid_host_reason("normalized_object").isNull()
    )
    map_id = when(is_fallback, lit(fallback_id)).otherwise(col("object_map_id"))
    return linked.withColumns({"is_fallback": is_fallback, "object_map_id": map_id})


def build_target_category_pairs(
    raw: DataFrame,
    object_map: DataFrame,
    domain_suffix: str | None,
    fallback_id: int | None = None,
    by_block: bool = False,
) -> DataFrame:
    """Pair each target from ``link_targets`` with every category of its finding.

    ``is_repeat`` flags case-insensitive duplicates of an earlier (host, category) pair in the same finding.
    """
    targets = link_targets(raw, object_map, domain_suffix, fallback_id, by_block)
    pairs = explode_delimited(targets, "category", "finding_category")
    is_duplicate_category = is_duplicate_at(
        "category_repeats", col("finding_category_pos") - 1
    )
    return pairs.select(
        "raw_finding_id",
        "target_pos",
        col("finding_category_pos").alias("category_pos"),
        *(name for name in STAGED_VALUE_COLUMNS if name != "object_map_id"),
        (col("is_repeat") | is_duplicate_category).alias("is_repeat"),
        *(name for name in ("object_map_id", "is_fallback") if name in targets.columns),
    )


def is_staged() -> Column:
    """Return whether a (host, category) pair has an ``object_map_id`` and is the first occurrence in its finding."""
    return col("object_map_id").isNotNull() & ~col("is_repeat")


def filter_staged_pairs(pairs: DataFrame) -> DataFrame:
    """Return the linked pairs that become staging rows, keeping only the first fallback host per finding."""
    staged = pairs.filter(is_staged())
    if "is_fallback" not in pairs.columns:
        return staged.select(*STAGING_ORDER, *STAGED_VALUE_COLUMNS)
    first_pos = F.min("target_pos").over(
        Window.partitionBy(
            get_block_id("raw_finding_id"), "raw_finding_id", "object_map_id"
        )
    )
    with_first_pos = staged.select(
        *STAGING_ORDER,
        *STAGED_VALUE_COLUMNS,
        "is_fallback",
        first_pos.alias("first_pos"),
    )
    return with_first_pos.filter(col("target_pos") == col("first_pos")).drop(
        "first_pos"
    )


def pair_counts() -> dict[str, Column]:
    """Return aggregates that reconcile the exploded pair count with the rejected and linked counts."""
    return {
        "exploded": count("*"),
        "rejected": count_if(col("object_map_id").isNull()),
        "linked": count("object_map_id"),
    }


def as_staging_table(staged: DataFrame, stamp: AuditStamp | None = None) -> DataFrame:
    """Add row ids and audit columns and conform to the staging schema, leaving rank and tracking columns null."""
    numbered = add_row_numbers_by_block(staged, "stg_finding_id", STAGING_ORDER)
    with_audit = with_audit_columns(
        numbered, ["stg_load_date"], ["stg_created_by"], stamp
    )
    return conform_to_schema(with_audit, STAGING, keep_empty=True)


def rejected_targets(
    raw: DataFrame, object_map: DataFrame, domain_suffix: str | None
) -> DataFrame:
    """Return every target that staging rejects, with the ``reason``."""
    targets = explode_targets(
        raw.select("raw_finding_id", "affected_targets"), domain_suffix
    )
    unmatched = join_lookup(
        targets, build_host_lookup(object_map), ["normalized_object"], "left_anti"
    )
    return unmatched.withColumn(
        "reason", coalesce(invalid_host_reason("normalized_object"), lit("not_in_map"))
    )


def find_dropped_findings(
    raw: DataFrame, object_map: DataFrame, domain_suffix: str | None
) -> DataFrame:
    """Return the raw findings that produce no staging rows, with target and category counts and the ``reason``."""
    categorized = raw.filter(count_delimited_values("category") > 0).select(
        "raw_finding_id", "affected_targets"
    )
    staged = filter_mapped(explode_targets(categorized, domain_suffix), object_map)
    drop_reasons = {
        "no_targets": col("target_count") == 0,
        "no_category": col("category_count") == 0,
    }
    return (
        # There are nearly as many staged ids as findings, so force a sort-merge join to prevent a broadcast.
        raw.join(
            staged.select("raw_finding_id").distinct().hint("merge"),
            "raw_finding_id",
            "left_anti",
        )
        .withColumn("target_count", count_delimited_values("affected_targets"))
        .withColumn("category_count", count_delimited_values("category"))
        .withColumn("reason", first_matching_label(drop_reasons, "no_linked_host"))
    )
