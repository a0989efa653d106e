"""Where jobs write when the session names no shared checkpoint folder."""

import os
import subprocess
import sys
import textwrap
from unittest.mock import MagicMock

import pytest

from tillroll.session import shared_root

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_run_folders_without_a_configured_checkpoint_folder(tmp_path):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark import SparkConf
        from pyspark.sql import SparkSession
        from tillroll.session import run_folder, shared_root

        conf = SparkConf(loadDefaults=False).setMaster("local[1]").set("spark.ui.enabled", "false")
        spark = SparkSession.builder.config(conf=conf).getOrCreate()
        assert spark.sparkContext.getCheckpointDir() is None
        root = shared_root(spark)
        assert shared_root(spark) == root
        a, b = run_folder(spark, "job"), run_folder(spark, "job")
        assert a != b and a.startswith(root) and b.startswith(root)
        spark.range(3).write.parquet(a)
        assert spark.read.parquet(a).count() == 3
        print("ok")
        """
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")


def test_a_cluster_without_a_shared_folder_is_an_error():
    spark = MagicMock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(spark)
