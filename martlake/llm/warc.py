"""Write pages as WARC archives, index their captures, and read them back in the order of the index.

Each task writes archives of bounded size, and with each archive the sorted index
lines of its captures: a run.  The lines are dealt out by ranges of URL key and
time, and in each range a loser tree merges what it holds of every run.  The
ranges one after another are the whole capture history.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import read_table, slices, stored, text_or_empty

T = TypeVar("T")
REVISIT_BYTES = 1000  # smaller payloads are written again instead of referring to an equal one
ARCHIVE_BYTES = 4 << 20  # an archive is closed once it is this large
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LAST_SECOND = 253_402_300_800  # the seconds from 1970 to the year 10000, which WARC dates can't name
UNDATED = datetime.datetime(1970, 1, 1)
LINE = "url_key string, captured timestamp_ntz, page_id long, start long, size long"


def url_key(url: Column) -> Column:
    """Host labels from the top down, then port, path and query in lower case: ``com,example,shop)/a?b``."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)
    rest = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/?#:]*((?::\d+)?[^#]*)", 1)
    labels = F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\."))
    return F.coalesce(F.concat(F.array_join(labels, ","), F.lit(")"), rest), F.lit(""))


def merge_runs(runs: list[Iterable[T]], key: Callable[[T], object]) -> Iterator[T]:
    """Merge sorted runs in order by a loser tree.  Of equal items, those of earlier runs come first.

    Each inner node of the tree remembers the run that lost there, so the next
    smallest item costs one comparison per level.
    """
    sources = [iter(run) for run in runs]
    size = len(sources)
    if not size:
        return
    heads: list[T | None] = []
    # An exhausted run ranks after all others.
    ranks: list[tuple] = []
    for i, source in enumerate(sources):
        head = next(source, None)
        heads.append(head)
        ranks.append((1, i) if head is None else (0, key(head), i))
    losers = [-1] * size  # losers[0] is the overall winner
    for entrant in range(size):
        node, winner = (size + entrant) // 2, entrant
        while node:
            if losers[node] < 0:
                losers[node] = winner
                break
            if ranks[losers[node]] < ranks[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        else:
            losers[0] = winner
    while ranks[losers[0]][0] == 0:
        winner = losers[0]
        yield heads[winner]
        head = heads[winner] = next(sources[winner], None)
        ranks[winner] = (1, winner) if head is None else (0, key(head), winner)
        node = (size + winner) // 2
        while node:
            if ranks[losers[node]] < ranks[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` as records to write: payload, its SHA-1 digest, and whether it repeats another page's payload.

    Of equal payloads of at least 1000 bytes, that of the largest ``page_id``
    is the response that the others refer to.  Rows that repeat this very
    page are responses too.
    """
    payload = F.encode(text_or_empty("html"), "UTF-8")
    records = pages.select("page_id", "url", "captured", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (
        records.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("captures"))
        .where("captures > 1 and latest is not null")
    )
    revisit = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("page_id"))
    return records.join(shared, F.col("digest") == F.col("shared"), "left").select(
        "page_id",
        "url",
        "captured",
        "payload",
        "digest",
        F.when(revisit, F.col("latest")).alias("refers_to"),
    )


def record_bytes(row: dict) -> bytes:
    """One WARC 1.1 record, gzipped by itself so that it can be read alone."""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(row["payload"])
    block = http if revisit else http + row["payload"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', row['url'] or 'about:blank')}",
        f"WARC-Date: {row['captured'] or UNDATED:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of one gzipped record."""

    def headers(lines: bytes) -> tuple[str, dict[str, str]]:
        first, *others = lines.decode().split("\r\n")
        return first, dict(line.split(": ", 1) for line in others)

    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    version, own = headers(head)
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    http, _, payload = rest[: int(own["Content-Length"])].partition(b"\r\n\r\n")
    return own, headers(http)[1], payload


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives: ``archive`` (its name), ``content`` (a ``.warc.gz`` file), ``lines`` (its sorted index).

    ``pages`` needs ``page_id``, ``url``, ``html`` and ``captured``, the time
    of capture; other columns are ignored.  Null html is an empty payload, and
    null times count as 1970.  Archives are rows of a stored table, as Spark
    can write those to any file system; each ``content`` is a whole file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, lines, closed = bytearray(), [], 0

        def archive() -> pa.RecordBatch:
            lines.sort(key=_order)
            nonlocal closed
            closed += 1
            name = f"{TaskContext.get().partitionId():06}-{closed:04}"
            row = {"archive": name, "content": bytes(content), "lines": lines}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in slices(batches, 64):
            for row in batch.to_pylist():
                data = record_bytes(row)
                own = {k: row[k] for k in ("url_key", "page_id")} | {"captured": row["captured"] or UNDATED}
                lines.append(own | {"start": len(content), "size": len(data)})
                content += data
                if len(content) >= ARCHIVE_BYTES:
                    yield archive()
                    content, lines = bytearray(), []
        if lines:
            yield archive()

    line = [("url_key", pa.string()), ("captured", pa.timestamp("us")), ("page_id", pa.int64())]
    line += [("start", pa.int64()), ("size", pa.int64())]
    schema = pa.schema([("archive", pa.string()), ("content", pa.binary()), ("lines", pa.list_(pa.struct(line)))])
    records = (
        with_revisits(pages)
        .withColumn("captured", F.col("captured").cast("timestamp_ntz"))
        .withColumn("url_key", url_key(F.col("url")))
    )
    kinds = f"archive string, content binary, lines array<struct<{LINE.replace(' ', ': ').replace(',:', ',')}>>"
    return stored(pages.sparkSession, records.mapInArrow(write, kinds))


def _order(line: dict) -> tuple:
    return line["url_key"], line["captured"], -1 if line["page_id"] is None else line["page_id"], line["start"]


def capture_history(archives: DataFrame, range_lines: int = 100_000) -> DataFrame:
    """The index lines of all ``archives`` with their ``place`` in the order of URL key, time and page.

    Ranges hold about ``range_lines`` lines each.  Their limits lie between
    captures, not between URLs, so a page captured very often is split too.
    """
    lines = archives.select("archive", F.posexplode("lines").alias("line", "own")).select("archive", "line", "own.*")
    ranges = max(1, -(-(archives.agg(F.sum(F.size("lines"))).first()[0] or 0) // range_lines))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        names = None
        for batch in batches:
            names = batch.schema
            for row in batch.to_pylist():
                runs.setdefault(row["archive"], []).append(row)
        # A shuffle may hand over a run's blocks in any order; sorting what is sorted in blocks is cheap.
        merged = merge_runs([sorted(own, key=lambda x: x["line"]) for _, own in sorted(runs.items())], _order)
        first = TaskContext.get().partitionId() << 32
        while some := list(itertools.islice(merged, 10_000)):
            rows = pa.RecordBatch.from_pylist(some, names)
            places = pa.array(range(first, first + len(some)), pa.int64())
            yield pa.record_batch([*rows.columns, places], names=[*names.names, "place"])
            first += len(some)

    return lines.repartitionByRange(ranges, "url_key", "captured", "page_id", "start").mapInArrow(
        merge, f"archive string, line int, {LINE}, place long"
    )


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Every record of ``archives``, read where the index says that it lies.

    Gives the archive and start, size and digest of the full payload, the kind
    of record and the page that a revisit refers to; with ``payloads`` also the
    payload, which revisits don't have.  Fails if a payload doesn't have the
    digest that was written with it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            name, content, lines = (column[0].as_py() for column in batch.columns)
            rows = []
            for line in lines:
                start = line["start"]
                head, http, payload = parse_record(content[start : start + line["size"]])
                digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in archive {name} at {start}")
                refers_to = int(head["WARC-Refers-To"][len("<urn:page:") : -1]) if revisit else None
                row = (name, start, int(http["Content-Length"]), digest, head["WARC-Type"], refers_to)
                rows.append(dict(zip(schema.names, (*row, None if revisit else payload), strict=False)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = [("archive", pa.string()), ("start", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    kinds += [("record_type", pa.string()), ("refers_to", pa.int64()), *[("payload", pa.binary())] * payloads]
    schema = pa.schema(kinds)
    columns = "archive string, start long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("archive", "content", "lines").mapInArrow(read, columns + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written as archives and read back, in the order of the merged index.

    The pages have no time of capture; their ids were given out in the order of
    the crawl and stand in for it, a second apart.  Ids too large for a date begin again at 1970.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    archives = write_archives(pages.withColumn("captured", F.timestamp_seconds(F.pmod("page_id", F.lit(LAST_SECOND)))))
    return (
        capture_history(archives)
        .join(read_archives(archives), ["archive", "start"])
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "place")
    )
