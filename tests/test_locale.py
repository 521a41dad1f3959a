"""Test that results do not depend on the JVM's default locale."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import fixledger
from fixledger.functions.text import upper
from fixledger.queries import sql
from fixledger.queries.catalog import all_queries
from tests.awkward_data import generate_edge_case_tables, write_data_folder
from tests.support import assert_same_rows, connect_duckdb, collect_rows, table


@pytest.fixture
def turkish_jvm(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    yield
    locale_class.setDefault(original_locale)


def test_upper_is_locale_independent(spark, turkish_jvm):
    df = table(spark, "text string", [("login é ß",)])
    assert collect_rows(df.select(F.upper("text"), upper("text"))) == [
        ("LOGİN É SS", "LOGIN É SS")
    ]
    assert df.select(upper("text").alias("text")).schema == df.schema


@pytest.mark.parametrize(
    "name", ["rank_issues", "check_constraints", "snapshot_merge_diff"]
)
def test_queries_are_locale_independent(spark, turkish_jvm, tmp_path, name):
    folder = write_data_folder(tmp_path, generate_edge_case_tables(seed=1))
    assert_same_rows(
        collect_rows(all_queries()[name](spark, folder)),
        connect_duckdb(folder).sql(sql.render_statement(name)).fetchall(),
    )


def test_spark_upper_is_only_used_in_text_module():
    source_paths = Path(fixledger.__file__).parent.rglob("*.py")
    assert [
        path.name
        for path in source_paths
        if "F.upper" in path.read_text(encoding="utf-8")
    ] == ["text.py"]
