"""Audit host discrepancies between the findings, the allow-list and the object map."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    left,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from fixledger.functions.expressions import (
    first_matching_label,
    global_aggregates,
    make_struct,
)
from fixledger.functions.hosts import (
    IGNORE_WORDS,
    extract_hosts,
    extract_host,
    invalid_host_reason,
    normalize_host,
)
from fixledger.functions.text import upper
from fixledger.operators.columns import explode_delimited
from fixledger.operators.keys import join_lookup
from fixledger.operators.object_map import normalize_host_list
from fixledger.session import checkpoint

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def allowlist_coverage(
    discovered: DataFrame, allowlist: DataFrame, object_map: DataFrame
) -> DataFrame:
    """Classify each host as ``not_assessed``, ``tracked``, ``to_register`` or ``unapproved``."""
    approved = normalize_host_list(allowlist, "server_name").withColumn(
        "entry", lit(True)
    )
    registered = normalize_host_list(object_map, "object_name").withColumn(
        "map_row", lit(True)
    )
    hosts = (
        discovered.select("host", "findings")
        .unionByName(approved, allowMissingColumns=True)
        .unionByName(registered, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            count("entry").alias("allowlist_entries"),
            coalesce(F.sum("findings"), lit(0)).alias("findings"),
            (count("map_row") > 0).alias("in_map"),
        )
    )
    cases = {
        "not_assessed": col("findings") == 0,
        "tracked": col("in_map"),
        "to_register": col("allowlist_entries") > 0,
    }
    return hosts.withColumn("coverage", first_matching_label(cases, "unapproved"))


def audit_allowlist(allowlist: DataFrame) -> DataFrame:
    """Return each approved host with its number of ``entries`` and any ``defect`` that prevents linking."""
    host_counts = (
        normalize_host_list(allowlist, "server_name")
        .groupBy("host")
        .agg(count("*").alias("entries"))
    )
    return host_counts.withColumn("defect", invalid_host_reason("host"))


def find_host_rule_conflicts(
    raw: DataFrame,
    domain_suffix: str | None,
    ignore_words: Sequence[str] = IGNORE_WORDS,
) -> DataFrame:
    """Count the targets that resolve to each host in discovery or linking but not both, with one example.

    A 'registers_only' target adds a host to the map, but its own finding is not linked. A 'links_only' target
    is linked only if another target registers the host.
    """
    targets = explode_delimited(
        raw.select("affected_targets"), "affected_targets", "target"
    )
    linked_host = when(invalid_host_reason("name").isNull(), col("name"))
    candidates = array(
        make_struct(
            host="discovered", conflict=lit("registers_only"), other=linked_host
        ),
        make_struct(host=linked_host, conflict=lit("links_only"), other="discovered"),
    )
    return (
        targets.groupBy("target")
        .count()
        .withColumn("discovered", extract_host("target", ignore_words))
        .withColumn("name", normalize_host("target", domain_suffix))
        .select("target", "count", inline(candidates))
        .filter(col("host").isNotNull() & ~col("host").eqNullSafe(col("other")))
        .groupBy("host", "conflict")
        .agg(F.sum("count").alias("mentions"), F.min("target").alias("example"))
    )


def suggest_host_matches(discovered: DataFrame, allowlist: DataFrame) -> DataFrame:
    """For each unapproved host, suggest every approved name at Levenshtein distance 1.

    Two different names are one edit apart if and only if they share a wildcard pattern, so an equi-join
    on patterns finds every match without comparing unrelated names. The sort-merge join hint is needed because
    Spark estimates the size of the patterns from the names, and would broadcast far more data than estimated.
    """
    approved = normalize_host_list(allowlist, "server_name").distinct()
    could_match = (
        length("host")
        <= global_aggregates(approved, longest=F.max(length("host")))["longest"] + 1
    )
    unapproved = discovered.filter(could_match).join(approved, "host", "left_anti")
    pattern = explode(_wildcard_patterns(col("host"))).alias("pattern")
    matches = checkpoint(
        unapproved.select("host", "findings", pattern)
        .join(
            approved.select(col("host").alias("suggestion"), pattern).hint("merge"),
            "pattern",
        )
        .filter(levenshtein("host", "suggestion", 1) == 1)
        .select("host", "suggestion", "findings")
        .distinct()
    )
    counts = matches.groupBy("host").agg(count("*").cast("int").alias("candidates"))
    return join_lookup(matches, counts, ["host"]).select(
        "host", "suggestion", "candidates", "findings"
    )


def _wildcard_patterns(name: Column) -> Column:
    """Return hashes of the name with a wildcard substituted for each character or inserted at each position."""

    def hash_patterns(wildcard_width: int) -> Column:
        return transform(
            sequence(lit(0), length(name) - wildcard_width),
            lambda prefix_len: xxhash64(
                left(name, prefix_len), substr(name, prefix_len + wildcard_width + 1)
            ),
        )

    return concat(hash_patterns(wildcard_width=1), hash_patterns(wildcard_width=0))


def approx_hosts_per_issue(
    raw: DataFrame, ignore_words: Sequence[str] = IGNORE_WORDS
) -> DataFrame:
    """Return the exact finding count and approximate distinct host count per upper-cased issue name.

    Only one HyperLogLog sketch per name and task is shuffled, and it takes a few bytes for names with few hosts.
    """
    mentions = raw.filter(col("issue_name").isNotNull()).select(
        upper("issue_name").alias("finding_key"),
        posexplode_outer(extract_hosts("affected_targets", ignore_words)).alias(
            "place", "host"
        ),
    )
    # An unmerged sketch's estimate depends on input order, so union each with itself for a deterministic result.
    sketch = hll_sketch_agg("host", _SKETCH_BITS)
    return mentions.groupBy("finding_key").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("findings"),
        hll_sketch_estimate(hll_union(sketch, sketch)).alias("approx_hosts"),
    )
