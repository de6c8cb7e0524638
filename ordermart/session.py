"""Spark session settings and the shared folders jobs write to.

:func:`build_session` is a convenience for running the jobs locally or from a
script; on a cluster, use the cluster's session and configure the same
options there.  The jobs themselves only rely on what they read from the
session:

* ``spark.checkpoint.dir`` -- the shared folder for streaming checkpoints and
  lineage cuts.  Jobs never fall back to a machine-local folder on a cluster;
  only a local-mode session without the setting gets a fresh temporary one.
* ``spark.sql.warehouse.dir`` -- where the warehouse tables and exports go.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast of
# small sides by measured size, partition coalescing, skew-join splitting),
# wall-clock (UTC) session time, and no Python call-site capture on every
# DataFrame call (it costs several JVM round trips per call when building
# plans; errors still name the failing operator).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ordermart", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The configured ``spark.checkpoint.dir`` (the cluster's shared folder).

    A local-mode session without the setting gets a fresh temporary folder
    and records it as its checkpoint directory; any other session must set
    it.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="ordermart-ckpt-")
        sc.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def warehouse_root(spark: SparkSession, name: str = "ordermart") -> str:
    """Folder of the warehouse named ``name`` under ``spark.sql.warehouse.dir``."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = checkpoint_base(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir()
