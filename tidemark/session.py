"""Session settings and the shared work folder.

Jobs that store data (snapshots, history versions, stream state) write under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a cluster. Only a
local-mode session with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Performance settings the jobs are tuned for; applied by :func:`configure` where the caller has
# not set them. None changes a result: overwrite modes and compression are given on each write.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows go to Python in small batches: an executor holds several, outside its heap, and texts can be long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state on disk instead of the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# The temporary folder of each local application that names no shared one. Spark's own settings
# cannot hold it: `spark.checkpoint.dir` is fixed once a session runs.
_local_roots: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` for every key the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, or a new local folder in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    application = spark.sparkContext.applicationId
    if application not in _local_roots:
        _local_roots[application] = tempfile.mkdtemp(prefix="tidemark-")
    return _local_roots[application]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of a storing job."""
    return f"{work_root(spark)}/tidemark/{purpose}/{uuid.uuid4().hex[:12]}"
