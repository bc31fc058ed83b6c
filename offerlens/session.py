"""Session helpers: where durable intermediate tables live, and size-checked broadcasts.

Intermediate tables and model artifacts are written below the shared folder the
cluster names in ``spark.checkpoint.dir``. When that setting is absent and the
session runs in local mode (tests, a laptop), a fresh private folder is made
and registered as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROOT_NAME = "offerlens"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting a local one only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; offerlens needs a shared folder for "
            "intermediate tables and model artifacts on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one job's output tables."""
    return f"{checkpoint_root(spark)}/{_ROOT_NAME}/runs/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back, so that it is computed once."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for artifacts reused across jobs.

    It lies right below the folder that ``spark.checkpoint.dir`` names, so that later sessions find what earlier ones
    saved (Spark gives every session a folder of its own for checkpoints). Without that setting
    artifacts live as long as the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), _ROOT_NAME, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """Hash of input file sizes and modification times, to key reusable artifacts."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        h.update(p.encode())
        if fs.exists(hpath):
            it = fs.listFiles(hpath, True)
            while it.hasNext():
                st = it.next()
                h.update(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}".encode())
    for e in extra:
        h.update(repr(e).encode())
    return h.hexdigest()[:20]


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and Spark plans a shuffle join.
    The check is one small counting job over a dimension table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish(spark: SparkSession, staged: str, final: str) -> str:
    """Move a fully written folder ``staged`` to ``final`` in one rename.

    Readers see either nothing or the whole artifact. When another run published
    ``final`` first, that copy is kept and the staged folder (made by this run) is
    removed.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.exists(dst) and fs.rename(src, dst):
        return final
    fs.delete(src, True)
    return final


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling process has made."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file (a column list, parameters as JSON) on any Hadoop file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20, floor: int = 200) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``: about one
    partition per ``target_bytes`` of input, so each shuffle block fits in executor
    memory. AQE then coalesces the small ones at run time."""
    return max(floor, -(-int(input_bytes) // int(target_bytes)))


def large_run_conf(input_bytes: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a run over a large event log on a cluster.

    Adaptive execution re-plans joins and partition counts from runtime sizes and
    splits skewed join partitions (a hot account); scans read splits of about the
    target size; time zone is fixed so date parsing does not depend on the host.
    ``checkpoint_dir`` must be a folder every executor can reach.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
    }
