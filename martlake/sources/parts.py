"""Tables in parts, such as months or hash buckets, of which a change rewrites only those it touches.

Every part lies in its own folder, and a manifest says which version of each part
counts.  A change writes new versions of the parts it touches, and then one new
manifest, so readers see all of the change or nothing of it, and a job that
stopped half way is simply run again.
"""

from __future__ import annotations

import json
import time
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martlake import session


@dataclass
class Manifest:
    """The feeds that the tables hold, and per table the folder of each part's current version."""

    feeds: list[str] = field(default_factory=list)
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    buckets: int | None = None  # how many hash buckets the parts are, if they are buckets


@dataclass
class PartStore:
    """Tables under ``root``, a folder of their own, in one part per value of the column ``key``."""

    spark: SparkSession
    root: str
    key: str

    def manifest(self) -> Manifest:
        folder = session.join(self.root, "manifests")
        names = [n for n in session.list_file_names(self.spark, folder) if n.endswith(".json")]
        return Manifest(**json.loads(session.read_text(self.spark, session.join(folder, max(names))))) if names else Manifest()

    def new_stamp(self) -> str:
        return f"{time.time_ns():020d}"

    def _publish(self, manifest: Manifest, stamp: str) -> None:
        folder = session.join(self.root, "manifests")
        draft = session.join(folder, f"{stamp}.draft")
        session.write_text(self.spark, draft, json.dumps(vars(manifest)))
        session.rename(self.spark, draft, session.join(folder, f"{stamp}.json"))

    def table(self, name: str, manifest: Manifest | None = None, parts: set[str] | None = None) -> DataFrame | None:
        """A table with its part's key, or only some of its parts; None if there are none."""
        held = (manifest or self.manifest()).parts.get(name, {})
        base = session.join(self.root, name)
        paths = [session.join(base, version, f"{self.key}={p}") for p, version in held.items() if parts is None or p in parts]
        return self.spark.read.option("basePath", base).parquet(*paths).drop("version") if paths else None

    def select_statement(self, name: str) -> str | None:
        """SQL that reads a table's current parts and skips the folders of all others; None if there are none."""
        by_version = defaultdict(list)
        for part, version in self.manifest().parts.get(name, {}).items():
            by_version[int(version.partition("=")[2])].append(part)
        if not by_version:
            return None
        counts = " OR ".join(f"(version = {v} AND {self.key} IN ({', '.join(parts)}))" for v, parts in by_version.items())
        return f"SELECT * EXCEPT (version, {self.key}) FROM parquet.`{session.join(self.root, name)}` WHERE {counts}"

    def _write(self, manifest: Manifest, name: str, rows: DataFrame, touched: set[str], stamp: str) -> None:
        """Give ``rows`` to the touched parts of a table, in place of what they held."""
        version = f"version={stamp}"
        folder = session.join(self.root, name, version)
        rows.hint("rebalance", self.key).write.mode("overwrite").partitionBy(self.key).parquet(folder)
        written = {f.partition("=")[2] for f in session.list_dirs(self.spark, folder) if f.startswith(f"{self.key}=")}
        kept = {p: v for p, v in manifest.parts.get(name, {}).items() if p not in touched}
        manifest.parts[name] = kept | dict.fromkeys(sorted(written), version)

    def replace(self, manifest: Manifest, name: str, rows: DataFrame, touched: set[str]) -> None:
        """Write the touched parts of one table anew and publish the change."""
        stamp = self.new_stamp()
        self._write(manifest, name, rows, touched, stamp)
        self._publish(manifest, stamp)
