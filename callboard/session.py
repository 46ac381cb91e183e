"""Session-level helpers: shared scratch folders and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects on a large cluster.  They are not
# forced on the caller's session; ``apply_recommended_conf`` sets them.
RECOMMENDED_CONF = {
    # Re-plan at run time: broadcast sides that turn out small, split skewed
    # join partitions, merge tiny shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keyed stream state (first arrival of every deal id) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended options on the session (the caller opts in).

    Call it before the first stream job writes its checkpoint: a stream's
    state store cannot change between runs.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and report folders
    below it.  On a cluster the setting must name storage every executor can
    reach, and a missing setting is an error.  Only a single-machine session
    (master ``local``), whose executors share the machine's disk, gets a
    fresh temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="callboard-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/callboard/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage, so a
    lost executor does not send recomputation back to the sources."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
