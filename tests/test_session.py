from unittest.mock import Mock

import pytest

from fixledger.errors import InputError
from fixledger.session import checkpoint, materialize, session_settings, shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession that has not checkpointed anything yet."""
    spark = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))
    spark = make_mock_session("yarn", "hdfs:///scratch")
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in shared_folder(spark)
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3


def test_session_settings_are_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
