"""Where jobs keep their intermediate and output tables.

Everything a job writes lands in a shared folder that every executor can reach:
the checkpoint folder the cluster names in ``spark.checkpoint.dir`` for
lineage cuts, and the output root (``spark.martlake.output.dir``, else the session's
warehouse folder) for tables.  File-system calls go through Hadoop's
``FileSystem`` so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.martlake.output.dir"

# Session settings these jobs are designed for on a large cluster: adaptive
# execution (runtime broadcast of small sides, skewed-partition splitting,
# partition coalescing), input splits and shuffle partitions of a few hundred
# megabytes, RocksDB for the unbounded streaming state, and clean-up of
# checkpoint files once their DataFrames are gone.  Size
# ``spark.sql.shuffle.partitions`` to the largest shuffle (about its bytes / 256 MB).
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    When the session names none, one is placed under the output root so that
    checkpoints are still written to shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return join(spark.conf.get("spark.sql.warehouse.dir"), "martlake")


def join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = out + "/" + p.strip("/")
    return out


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the output root for one run's work."""
    return join(output_root(spark), *parts, uuid.uuid4().hex[:12])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """A hash of the names, sizes and times of all files under ``path``, to detect changed input.

    Folders' own times are left out, as object stores don't keep them.
    """
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return "absent"
    files = fs.listFiles(hpath, True)
    seen = []
    while files.hasNext():
        status = files.next()
        seen.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or pointer) through the Hadoop file system."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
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


# Folders of the package that decide what the star and its reports hold.
STAR_SOURCES = ("functions", "operators", "plans", "sources")


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """A short hash of the source behind the star and its reports, so outputs of different code never mix."""
    root = Path(__file__).parent
    h = hashlib.sha1()
    for p in sorted(root.rglob("*")):
        if p.suffix in (".py", ".sql") and p.is_file() and p.relative_to(root).parts[0] in STAR_SOURCES:
            h.update(p.relative_to(root).as_posix().encode())
            h.update(p.read_bytes())
    return h.hexdigest()[:10]


def list_file_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc, jvm = _fs(spark, src)
    if not fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created itself (never an input or argument path)."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
