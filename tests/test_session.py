"""Where a session keeps its checkpoints."""

from unittest.mock import Mock

import pytest

from picoseq.session import ensure_checkpoint_dir


def session(master, **conf):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.side_effect = [None, "set"]
    spark.conf.get.side_effect = lambda key, default=None: conf.get(key.replace(".", "_"), default)
    return spark


def test_a_cluster_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session("spark://host:7077", spark_sql_warehouse_dir="/w"))
    cluster = session("spark://host:7077", spark_checkpoint_dir="/shared")
    assert ensure_checkpoint_dir(cluster) == "set"
    cluster.sparkContext.setCheckpointDir.assert_called_with("/shared")
    local = session("local[8]", spark_sql_warehouse_dir="/w/")
    ensure_checkpoint_dir(local)
    local.sparkContext.setCheckpointDir.assert_called_with("/w/_checkpoints")
