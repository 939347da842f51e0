"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes, splits skewed join partitions and coalesces small shuffle
# partitions, so a high shuffle-partition count is safe for small inputs and
# keeps partitions near the advisory size for large ones. Scans split files
# into 256 MiB pieces. RocksDB keeps streaming state off the JVM heap. UTC
# keeps the rating feed's day boundaries stable. Checkpoints that nothing refers
# to any more are deleted, so iterative jobs keep only their last rounds.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelscope",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must be a shared file
    system that survives the loss of executors; it is read from the session and
    a job fails loudly when it is unset. Only a local-mode session (one machine,
    so nothing to share) gets a fresh temporary folder when none is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelscope-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared checkpoint folder with the SparkContext and return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    The returned frame reads the written data, so its lineage is cut and it
    survives the loss of the executors that computed it. Never a local
    checkpoint, which lives on executor disks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


OUTPUT_MARKER = "_reelscope_output"


def claim_output_root(spark: SparkSession, root: str) -> str:
    """Make ``root`` a folder this library may replace output in, and return it.

    A new or empty folder is claimed by writing a marker file into it. A
    folder that already carries the marker was claimed by an earlier run, so
    its sub-folders (this library's own outputs) may be overwritten on a
    rerun. Any other non-empty folder is refused, so existing data that the
    library did not write is never replaced.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marker = jvm.org.apache.hadoop.fs.Path(path, OUTPUT_MARKER)
    if fs.exists(path) and not fs.exists(marker) and len(fs.listStatus(path)) > 0:
        raise FileExistsError(f"{root} holds data this library did not write; choose another folder")
    if not fs.exists(marker):
        fs.mkdirs(path)
        fs.create(marker, True).close()
    return root.rstrip("/")


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Numbers of the versions of a published table, and whether each is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath() for f in fs.listStatus(path) if f.getPath().getName().startswith("version-")]
    return {int(p.getName().removeprefix("version-")): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table under ``root`` and return it as written.

    Earlier versions stay as they are, so a run that stops half-way takes nothing
    from readers. Delete versions that nobody reads any more as you see fit.
    """
    spark = df.sparkSession
    root = claim_output_root(spark, root)
    df.write.parquet(f"{root}/version-{max(_versions(spark, root), default=0) + 1:06d}")
    return read_published(spark, root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of the table that ``publish`` keeps under ``root``."""
    complete = [number for number, whole in _versions(spark, root).items() if whole]
    if not complete:
        raise FileNotFoundError(f"{root} holds no complete version of a table")
    return spark.read.parquet(f"{root}/version-{max(complete):06d}")
