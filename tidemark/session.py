"""Session settings the engine relies on, and where it keeps state.

All times are zone-less and hold UTC, so the session time zone must be UTC:
``date_trunc`` and ``date_format`` pass values through it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job sets on the session it is given.  They are runtime SQL
# settings, so they also apply to a session someone else built.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams keep a row for each key.  By default all of them lie in the heap; RocksDB keeps them on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

WAREHOUSE_SETTING = "spark.tidemark.warehouse"
DATASET_SETTING = "spark.tidemark.dataset"

# Version of the warehouse layout; tables written by another layout are never read.
LAYOUT_VERSION = "layout-3"


def dataset_key(root: str) -> str:
    """Short stable name of an input dataset, from its location."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def configure(spark: SparkSession, dataset_root: str | None = None) -> SparkSession:
    """Apply the runtime settings the engine needs; returns the same session.

    With ``dataset_root``, the tables jobs write go to that dataset's own part
    of the warehouse, so runs over different inputs never overwrite each other.
    """
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if dataset_root is not None:
        spark.conf.set(DATASET_SETTING, dataset_key(dataset_root))
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A session for local runs and tests: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Spark derives it from ``spark.checkpoint.dir`` when the application starts
    (or from ``SparkContext.setCheckpointDir``).  On a cluster one must be set.
    In local mode, and only when none is set, a fresh folder is made for this
    session and registered as the checkpoint directory.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root under which layer tables (source, raw, bronze, silver, gold) are written.

    ``spark.tidemark.warehouse`` when set, otherwise a folder inside the
    checkpoint root; then the layout version and the current dataset.
    """
    root = spark.conf.get(WAREHOUSE_SETTING, None) or checkpoint_root(spark) + "/tidemark-warehouse"
    dataset = spark.conf.get(DATASET_SETTING, None)
    return f"{root.rstrip('/')}/{LAYOUT_VERSION}" + (f"/{dataset}" if dataset else "")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
