"""Session construction and the shared folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package relies on: UTC for any displayed
# timestamp, adaptive execution for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast only when the measured size
# allows it) and Arrow for the record reader.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Most bytes of an Arrow batch. Long texts and files would otherwise fill the
# memory that a task has outside the heap.
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def build_session(master: str | None = None, app_name: str = "snapfeed",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as given. A local session without it gets a fresh temporary folder. On a
    cluster executors could not see that folder, so there the setting is needed.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local") and "cluster" not in sc.master:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapfeed-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder beside the checkpoints for tables this package writes."""
    base = spark.conf.get("spark.snapfeed.store.dir", None)
    if base:
        return base.rstrip("/") + "/" + name
    ckpt = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint dir is <configured>/<uuid>; store next to the uuid folder.
    parent = ckpt.rsplit("/", 1)[0]
    return parent + "/snapfeed/" + name


def saved(df: DataFrame, by: str | None = None) -> DataFrame:
    """Compute a table once, in files beside the checkpoints, and go on from these.

    Their size is known. A checkpoint keeps Spark's estimate, which every join
    multiplies: after some rounds of joins it has millions of digits, and planning
    takes twice as long with each round. With ``by``, a later read of some values of
    that column opens only their files.
    """
    path = work_dir(df.sparkSession, f"rounds/{uuid.uuid4().hex}")
    (df.hint("rebalance", by).write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Record decoding and other Arrow-batched steps run package code inside
    tasks. Unless the package is already installed on the executors, it is
    zipped once per application and added with ``addPyFile``. Arrow batches
    get a limit in bytes unless the session has a lower one.
    """
    import os
    import zipfile

    if not 0 < int(spark.conf.get(ARROW_BATCH).rstrip("b")) <= ARROW_BATCH_BYTES:
        spark.conf.set(ARROW_BATCH, str(ARROW_BATCH_BYTES))
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="snapfeed-pkg-") + "/snapfeed.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
