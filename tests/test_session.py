"""A local session without any checkpoint setting still gets a working
shared folder, and checkpointing operators run in it."""

import os
import subprocess
import sys
import tempfile

SCRIPT = r"""
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .getOrCreate())
assert not spark.conf.get("spark.checkpoint.dir", None)
from reelstat.session import shared_root, work_dir
from reelstat.plans.similarity import weighted_pagerank
root = shared_root(spark)
assert work_dir(spark, "x").startswith(root + "/reelstat/x-")
edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0)], "src BIGINT, dst BIGINT, w DOUBLE")
total = sum(r.rank for r in weighted_pagerank(edges).collect())
assert abs(total - 1.0) < 1e-9, total
print("OK")
"""


def test_local_session_without_checkpoint_setting():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="reelstat-conf-"))
    done = subprocess.run([sys.executable, "-c", SCRIPT, repo], env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.stdout.strip().endswith("OK"), done.stderr[-2000:]
