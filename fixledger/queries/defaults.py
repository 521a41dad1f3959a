"""Default settings and output helpers shared by the queries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession

from fixledger.plans.layers import Layers
from fixledger.session import create_small_df, work_folder

HOME_DOMAIN = ".corp.example"

# The reporting period. Reports never use the current time, so reruns are deterministic.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2025, 12, 31)


def output_store(spark: SparkSession, out: str | None) -> Layers:
    """Return the store at ``out`` for a query's output tables, or a new store if ``out`` is not set."""
    return Layers(spark, out or work_folder(spark, "store"))


def store_counts(store: Layers, table: str, counts: Mapping[str, int]) -> None:
    """Write a job's counts as a single-row table."""
    schema = ", ".join(f"{name} long" for name in counts)
    store.replace(table, create_small_df(store.spark, [tuple(counts.values())], schema))
