"""Object map maintenance: host discovery, allowlist filtering and stable id assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    when,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import is_duplicate_at, duplicate_flags
from fixledger.functions.hosts import IGNORE_WORDS, extract_hosts
from fixledger.functions.text import is_one_of, strip, upper
from fixledger.operators.columns import (
    AuditStamp,
    conform_to_schema,
    with_audit_columns,
)
from fixledger.operators.ordering import sort_rows
from fixledger.schemas import OBJECT_MAP, UNKNOWN_HOST
from fixledger.session import create_small_df


def discover_objects(
    raw: DataFrame, ignore_words: Sequence[str] = IGNORE_WORDS
) -> DataFrame:
    """Return each ``host`` in the findings' targets with its mention count, finding count and first finding id.

    Duplicates within a finding are flagged in the row, so only one partial count per host is shuffled.
    """
    hosts = extract_hosts("affected_targets", ignore_words)
    return (
        raw.select("raw_finding_id", hosts.alias("hosts"))
        .withColumn("repeats", duplicate_flags(col("hosts")))
        .select("*", posexplode_outer("hosts").alias("index", "host"))
        .dropna(subset="host")
        .groupBy("host")
        .agg(
            count("*").alias("mentions"),
            count_if(~is_duplicate_at("repeats", col("index"))).alias("findings"),
            F.min("raw_finding_id").alias("first_raw_finding_id"),
        )
    )


def normalize_host_list(df: DataFrame, column: str) -> DataFrame:
    """Normalize manually maintained names into a ``host`` column, dropping blanks but keeping duplicates."""
    return df.select(upper(strip(column)).alias("host")).filter(col("host") != "")


def require_approved_hosts(allowlist: DataFrame) -> None:
    """Raise ``InputError`` if the allowlist has no hosts, which would silently produce an empty report."""
    if normalize_host_list(allowlist, "server_name").isEmpty():
        raise InputError("the allow-list names no host")


def filter_allowlisted(hosts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the rows whose ``host`` is on the allowlist."""
    return hosts.join(
        normalize_host_list(allowlist, "server_name").distinct(), "host", "left_semi"
    )


def filter_unregistered(hosts: DataFrame, object_map: DataFrame) -> DataFrame:
    """Return the rows whose ``host`` is not yet in the object map."""
    return hosts.join(
        normalize_host_list(object_map, "object_name"), "host", "left_anti"
    )


def get_unknown_and_max_ids(object_map: DataFrame) -> tuple[int | None, int]:
    """Return the Unknown row's id (None if missing) and the maximum id (0 if the map is empty)."""
    unknown_id = F.min(
        when(is_one_of("object_name", [UNKNOWN_HOST]), col("object_map_id"))
    )
    return tuple(
        object_map.agg(unknown_id, coalesce(F.max("object_map_id"), lit(0))).first()
    )


def build_unknown_row(
    spark: SparkSession, object_map_id: int = 1, stamp: AuditStamp | None = None
) -> DataFrame:
    """Build the placeholder row for unregistered hosts. It can also serve as an initial object map."""
    schema = "object_map_id long, object_name string, object_type string"
    return _as_map_rows(
        create_small_df(spark, [(object_map_id, UNKNOWN_HOST, UNKNOWN_HOST)], schema),
        stamp,
    )


def seed_unknown(object_map: DataFrame, stamp: AuditStamp | None = None) -> DataFrame:
    """Append the Unknown row with the next available id, unless the map already has one."""
    unknown_id, last_id = get_unknown_and_max_ids(object_map)
    if unknown_id is not None:
        return object_map
    unknown_row = build_unknown_row(object_map.sparkSession, last_id + 1, stamp)
    return object_map.unionByName(unknown_row, allowMissingColumns=True)


def build_map_inserts(
    object_map: DataFrame,
    raw: DataFrame,
    allowlist: DataFrame,
    ignore_words: Sequence[str] = IGNORE_WORDS,
    stamp: AuditStamp | None = None,
) -> DataFrame:
    """Build the rows to insert into the map: Unknown if missing, then new allowlisted hosts in name order."""
    new_hosts = filter_unregistered(
        _discover_approved_hosts(raw, allowlist, ignore_words), object_map
    )
    return _assign_map_ids(new_hosts, *get_unknown_and_max_ids(object_map), stamp)


def build_object_map(
    raw: DataFrame, allowlist: DataFrame, ignore_words: Sequence[str] = IGNORE_WORDS
) -> DataFrame:
    """Build a new object map from the Unknown row and the allowlisted hosts in the findings."""
    return _assign_map_ids(
        _discover_approved_hosts(raw, allowlist, ignore_words),
        unknown_id=None,
        last_id=0,
        stamp=None,
    )


def extend_object_map(
    object_map: DataFrame,
    raw: DataFrame,
    allowlist: DataFrame,
    ignore_words: Sequence[str] = IGNORE_WORDS,
    stamp: AuditStamp | None = None,
) -> DataFrame:
    """Append the rows from ``build_map_inserts`` to the map. Existing rows and ids never change."""
    inserts = build_map_inserts(object_map, raw, allowlist, ignore_words, stamp)
    return object_map.unionByName(inserts, allowMissingColumns=True)


def _discover_approved_hosts(
    raw: DataFrame, allowlist: DataFrame, ignore_words: Sequence[str]
) -> DataFrame:
    require_approved_hosts(allowlist)
    hosts = raw.select(
        explode(extract_hosts("affected_targets", ignore_words)).alias("host")
    ).distinct()
    return filter_allowlisted(hosts, allowlist).filter(
        col("host") != UNKNOWN_HOST.upper()
    )


def _assign_map_ids(
    new_hosts: DataFrame, unknown_id: int | None, last_id: int, stamp: AuditStamp | None
) -> DataFrame:
    ids = col("place") + (last_id + 1 if unknown_id is None else last_id)
    numbered = sort_rows(new_hosts, ["host"], "place")
    rows = _as_map_rows(
        numbered.withColumns({"object_map_id": ids, "object_name": col("host")}), stamp
    )
    return (
        build_unknown_row(new_hosts.sparkSession, last_id + 1, stamp).union(rows)
        if unknown_id is None
        else rows
    )


def _as_map_rows(df: DataFrame, stamp: AuditStamp | None) -> DataFrame:
    with_audit = with_audit_columns(
        df, ["created_date", "modified_date"], ["created_by", "modified_by"], stamp
    )
    return conform_to_schema(with_audit, OBJECT_MAP, keep_empty=True)
