import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from fixledger import schemas
from fixledger.errors import InputError
from fixledger.plans import layers
from tests.support import collect_rows, table


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("test.numbers", spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    for write in (store.replace, store.append):
        with pytest.raises(SparkRuntimeException):
            write("test.numbers", failing_df, "failed")
        assert collect_rows(store.read("test.numbers")) == [(0,), (1,)]
        assert not store.holds("test.numbers", "failed")


def test_overwriting_table_from_itself_does_not_affect_existing_readers(spark, store):
    original_df = store.replace("test.numbers", spark.range(2))
    store.append("test.numbers", spark.range(5, 6), "late-rows")
    assert store.holds("test.numbers", "late-rows")
    store.replace(
        "test.numbers", store.read("test.numbers").selectExpr("id * 10 AS id")
    )
    assert collect_rows(original_df) == [(0,), (1,)]
    assert collect_rows(layers.Layers(spark, store.root).read("test.numbers")) == [
        (0,),
        (10,),
        (50,),
    ]


def test_reading_missing_table_raises_input_error(store):
    with pytest.raises(InputError, match="no table raw.findings"):
        store.read(layers.RAW)


def test_view_reflects_latest_production_version(spark, tmp_path):
    store = layers.Layers(spark, str(tmp_path / "it's a 100% odd path"), "sql_clients_")
    store.provision()
    for name in ("first", "second"):
        store.take_over(
            layers.PRODUCTION, table(spark, "finding_name string", [(name,)])
        )
        assert collect_rows(
            spark.sql("SELECT finding_name FROM sql_clients_prod.vw_findings")
        ) == [(name,)]


def test_provisioning_does_not_overwrite_another_stores_tables(spark, store, tmp_path):
    store.provision()
    with pytest.raises(InputError, match="another catalog prefix"):
        layers.Layers(spark, str(tmp_path / "other"), store.prefix).provision(
            reset=True
        )
    assert spark.table(store.sql_name(layers.OBJECT_MAP)).count() == 1
    assert store.report().isEmpty()


def test_provisioning_adds_unknown_row_only_if_missing(spark, store):
    store.take_over(layers.OBJECT_MAP, table(spark, schemas.OBJECT_MAP, [(7, "SQL01")]))
    store.provision()
    store.provision()
    hosts_df = spark.table(store.sql_name(layers.OBJECT_MAP))
    assert collect_rows(hosts_df, "object_map_id", "object_name") == [
        (7, "SQL01"),
        (8, "Unknown"),
    ]
    assert (
        hosts_df.filter("created_date IS NOT NULL AND modified_by IS NOT NULL").count()
        == 1
    )
