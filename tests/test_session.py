from types import SimpleNamespace

import pytest

from emberline.session import materialize, new_scratch_path, temporary_conf


def make_fake_session(master, **settings):
    """Return a stub for a cluster SparkSession, since tests cannot start a real one."""
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(spark, "sums")
    second = new_scratch_path(spark, "sums")
    assert first.startswith("hdfs:///shared/emberline/app-1/sums-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(master), "sums")


def test_materialized_dataframe_is_read_from_files(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.inputFiles() and sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]


def test_temporary_conf_restores_value_after_exception(spark):
    with pytest.raises(KeyError), temporary_conf(
        spark, "spark.sql.shuffle.partitions", 3
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
