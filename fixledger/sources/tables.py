"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fixledger.schemas import DATASET_SCHEMAS
from fixledger.session import repartition_across_cores, estimate_input_bytes

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``DATASET_SCHEMAS``. See ``read_parquet`` for ``spread``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name, spread)


def read_parquet(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet data using the schema declared for ``table_name`` in ``DATASET_SCHEMAS``.

    Set ``spread`` for jobs with expensive per-row work: a table too small to use half the cores is then
    repartitioned across all of them. Larger tables are not repartitioned.
    """
    df = spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(path)
    if (
        spread
        and estimate_input_bytes(df)
        < spark.sparkContext.defaultParallelism // 2 * _MIN_SPLIT_BYTES
    ):
        return repartition_across_cores(df, df.columns[0])
    return df
