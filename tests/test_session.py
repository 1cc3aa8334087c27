"""Where state goes: the configured shared folder, or a private one for an unconfigured local session."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    from pricebars.session import fresh_path, path_exists, state_root
    before = spark.sparkContext.getCheckpointDir()
    root = state_root(spark)
    path = fresh_path(spark, "probe")
    spark.range(3).write.parquet(path)
    print("STATE", before is None, root.startswith("file:"), path.startswith(root), path_exists(spark, path))
    """
)


def test_unconfigured_local_session_gets_a_private_state_folder():
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="pricebars-empty-conf-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT, REPO], capture_output=True, text=True, timeout=300,
                         check=True, env=env).stdout
    line = [x for x in out.splitlines() if x.startswith("STATE")][-1]
    assert line.split()[1:] == ["True", "True", "True", "True"]


def test_configured_folder_is_used(spark):
    from pricebars.session import fresh_path, state_root

    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert state_root(spark) == configured.rstrip("/")
    assert fresh_path(spark, "x").startswith(state_root(spark) + "/x-")
