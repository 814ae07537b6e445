"""Session construction and the shared scratch location for job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, app_name: str = "kpiforge", conf: dict | None = None
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  If neither is set, a local session gets a temporary folder
    of its own; on a cluster, whose machines would not see it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="kpiforge-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/kpiforge-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kpiforge`` importable on executors, once per Spark application.

    Plans that run Python on executors (pandas functions) pickle references to
    this package.  A zip of it is added with ``addPyFile``, which Spark
    distributes to every executor, including ones that join later.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APPS:
        return
    import os
    import zipfile

    import kpiforge

    package_dir = os.path.dirname(os.path.abspath(kpiforge.__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="kpiforge-pyfiles-"), "kpiforge.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED_APPS.add(sc.applicationId)


def sizing_conf(input_bytes: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings that keep shuffle partitions near ``target_partition_bytes`` for an input size.

    Shuffle partitions start at input size / target (at least 200) so no
    partition outgrows executor memory before adaptive execution coalesces or
    splits them; skewed partitions are split at five times the target.
    """
    partitions = max(200, int(input_bytes // target_partition_bytes) + 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(5 * target_partition_bytes),
    }
