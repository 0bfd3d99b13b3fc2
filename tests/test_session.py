"""A local session works without any Spark configuration."""

import os
import subprocess
import sys
from pathlib import Path

STORE = """
from creditlens.session import build_session, checkpoint_root, new_work_dir
spark = build_session("plain", "local[2]")
path = new_work_dir(spark, "numbers")
spark.range(5).write.parquet(path)
assert spark.read.parquet(path).count() == 5
assert path.startswith(checkpoint_root(spark) + "/")
"""


def test_a_local_session_without_settings_can_store_results(tmp_path):
    root = str(Path(__file__).resolve().parent.parent)
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", STORE], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
