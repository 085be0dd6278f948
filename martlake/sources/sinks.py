"""Table writers with all-or-nothing visibility.

``publish`` writes a table version into its own new folder; Spark's commit
protocol marks a finished write with ``_SUCCESS``, and readers only ever open
the newest version that has the marker.  A write that fails half way leaves an
unmarked folder that no reader opens, so every table is seen wholly old or
wholly new.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martlake import session

VERSION_PREFIX = "v="
LEDGER = "_LEDGER"


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [d for d in session.list_dirs(spark, table_dir) if d.startswith(VERSION_PREFIX)]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of a table, or None."""
    for v in sorted(_versions(spark, table_dir), reverse=True):
        if session.exists(spark, session.join(table_dir, v, "_SUCCESS")):
            return session.join(table_dir, v)
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version(spark, table_dir)
    return spark.read.parquet(path).drop(LOAD_RANGE) if path else None


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, max_records: int | None = None, row_group_bytes: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and return its folder."""
    spark = df.sparkSession
    stamp = f"{VERSION_PREFIX}{time.time_ns():020d}"
    path = session.join(table_dir, stamp)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    if row_group_bytes:
        w = w.option("parquet.block.size", row_group_bytes)
    w.parquet(path)
    if not session.exists(spark, session.join(path, "_SUCCESS")):
        raise RuntimeError(f"write of {table_dir} did not commit")
    return path


LOAD_RANGE = "load_range"


@dataclass
class RangeLoad:
    """A table version that is written range by range; its ledger names the source and the ranges' limits."""

    spark: SparkSession
    path: str
    limits: list

    def _folder(self, i: int) -> str:
        return session.join(self.path, f"{LOAD_RANGE}={i}")

    def has(self, i: int) -> bool:
        return session.exists(self.spark, session.join(self._folder(i), "_SUCCESS"))

    def write(self, i: int, rows: DataFrame, row_group_rows: int) -> None:
        """Write one range, unless another load of the same source has finished it meanwhile.

        The range is written under a hidden name of its own and then moved to its
        place, so files that another load or reader may have open never go away.
        """
        scratch = session.join(self.path, f"_{LOAD_RANGE}-{i}-{uuid.uuid4().hex}")
        rows.write.option("parquet.block.row.count.limit", row_group_rows).parquet(scratch)
        if self.has(i):
            session.delete_own(self.spark, scratch)
        else:
            session.rename(self.spark, scratch, self._folder(i))

    def finish(self) -> str:
        """Make the version visible, once every range is in it."""
        missing = [i for i in range(len(self.limits) + 1) if not self.has(i)]
        if missing:
            raise RuntimeError(f"{self.path} lacks the ranges {missing}")
        done = session.join(self.path, "_SUCCESS")
        if not session.exists(self.spark, done):
            session.write_text(self.spark, done, "")
        return self.path


def open_load(spark: SparkSession, table_dir: str, source_id: str, limits: Callable[[], list]) -> RangeLoad:
    """The newest version of a table if it was begun from the same source, complete or not; else a new one.

    ``limits`` is asked only for a new version, so a load that goes on keeps its ranges.
    """
    for version in sorted(_versions(spark, table_dir), reverse=True)[:1]:
        path = session.join(table_dir, version)
        ledger = json.loads(session.read_text(spark, session.join(path, LEDGER)) or "{}")
        if ledger.get("source") == source_id:
            return RangeLoad(spark, path, ledger["limits"])
    load = RangeLoad(spark, session.join(table_dir, f"{VERSION_PREFIX}{time.time_ns():020d}"), limits())
    session.write_text(spark, session.join(load.path, LEDGER), json.dumps({"source": source_id, "limits": load.limits}))
    return load


CSV_NULL = "\\N"  # null marker of exported CSV, as bulk loaders read it


def export_csv(df: DataFrame, path: str, null_value: str = CSV_NULL) -> None:
    """Headered CSV without an index column, replacing earlier output.

    Quotes inside values are doubled, blanks are kept, timestamps keep their
    microseconds, null is written as ``null_value`` and empty text as ``""``,
    so every value survives a round trip through :func:`read_feed`.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def write_json_document(df: DataFrame, folder: str, name: str) -> str:
    """Write a one-row document as the single JSON file ``folder/name.json`` and return its path.

    Spark writes the document into a scratch folder of this run; its one part
    file is then moved to the final name and the scratch folder removed.
    """
    spark = df.sparkSession
    scratch = session.join(folder, f"_{name}_{time.time_ns()}")
    df.coalesce(1).write.mode("errorifexists").json(scratch)
    [part] = [p for p in session.list_file_names(spark, scratch) if p.startswith("part-")]
    target = session.join(folder, f"{name}.json")
    session.rename(spark, session.join(scratch, part), target)
    session.delete_own(spark, scratch)
    return target
