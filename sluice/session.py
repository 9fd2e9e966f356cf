"""Session settings the operators rely on, and the shared scratch location.

Two settings change results, so every job sets them before building a plan:

* ``spark.sql.session.timeZone=UTC``: message times, dead-letter timestamps and
  zone-less payload times are all UTC.
* ``spark.sql.variant.allowDuplicateKeys=true``: a JSON object that repeats a
  key keeps the last value instead of failing to parse.

Jobs that write intermediate tables or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that parsing and time handling depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session with neither gets a fresh folder, which is then registered as
    the checkpoint folder so later calls agree.  A cluster session without the
    setting is an error: a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, GCS) before running jobs that stage data"
        )
    root = tempfile.mkdtemp(prefix="sluice-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """The path of a fresh, uniquely named folder under the checkpoint root; the first write makes it."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
