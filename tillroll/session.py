"""Spark session defaults and the shared work folder for saved outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for timestamps, adaptive query
# execution for runtime re-planning (partition coalescing, skew-join splits,
# size-checked broadcast joins), and Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that own them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tillroll",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a local one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    A fresh local folder is created only for sessions that have none (tests,
    notebooks on one machine).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written outputs (tables, models), under the shared checkpoint root.

    Each call gets its own new sub-folder, so concurrent or repeated runs never
    touch each other's files; nothing in the library overwrites or deletes a folder.
    """
    root = spark.conf.get("tillroll.output.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/tillroll-outputs"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def model_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Stable folder for a model trained on the tables under ``base_dir``, so later jobs load rather than refit."""
    import hashlib

    root = spark.conf.get("tillroll.model.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/tillroll-models"
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{tag}/{name}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile`` of a zip of it), once per context.

    Operators that run Python inside tasks (Arrow batch functions) call this so
    their helpers resolve on executors that do not have the package installed.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-pyfiles-"), "tillroll.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(id(sc))
