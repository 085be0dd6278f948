"""Remove passages that occur more than once, found exactly and byte by byte.

Two equal passages hold the same least-hashed gram at the same place, so runs of
passages that share their least gram are dealt out by it, each different run once
with the number of its occurrences.  What meets there is joined to one text,
whose Burrows-Wheeler transform tells which passages are equal: strings are
extended backwards, breadth first, which finds the places where neighbours in
sorted order share 0, 1, 2, ... bytes.  At the passage length it stops, and what is
not yet parted is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import read_table, slices, stored, text_or_empty

LENGTH = 200  # bytes of a passage
GRAM = 32  # bytes of the grams whose least hash deals out the passages
RUN = 4096  # passages in one run at most, which long repetitions of a few letters would exceed
SCAN_BYTES = 1 << 18  # text that is worked on at once
PLACE_BITS = 20
RANGES = pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()}))
GROUP_BYTES = 1 << 20  # text of one group; larger groups are dealt out again by longer grams


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    mixed, width = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < size:
        step = min(width, size - width)
        mixed = mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        mixed ^= mixed >> np.uint64(31)
        width += step
    return mixed


def least_within(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the ``size`` values from each place on."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def runs(texts: list[bytes], gram: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of successive passages with the same least gram, in texts of less than ``2**PLACE_BITS`` bytes in all.

    Returns the text's number, the first place, the number of passages, the
    gram's hash, and whether the run holds the gram more than once.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    # With its place in the low bits, the first of equal grams is the least.
    hashes = gram_hashes(data, gram) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
    least = least_within(hashes | np.arange(len(hashes), dtype=np.uint64), length - gram + 1)
    grams = (least >> np.uint64(PLACE_BITS)).view(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = owner[: len(grams)] == owner[length - 1 :]
    edges = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (whole[1:] != whole[:-1])])
    counts = np.diff(np.r_[edges, len(grams)])
    edges, counts = edges[whole[edges]], counts[whole[edges]]
    again = least[edges] != least[edges + counts - 1]
    parts = -(-counts // RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, counts = np.repeat(edges, parts) + nth * RUN, np.minimum(np.repeat(counts, parts) - nth * RUN, RUN)
    text = owner[first]
    return text, first - (np.cumsum(sizes) - sizes)[text], counts, grams[first], np.repeat(again, parts)


def sorted_places(codes: np.ndarray, depth: int) -> np.ndarray:
    """All places of the circular text in the order of the ``depth`` codes, or more, that follow them."""
    size = len(codes)
    room = max(1, int(size - 1).bit_length())
    letter = int(codes.max() + 1).bit_length()
    place = np.arange(size, dtype=np.uint64)
    key = codes.astype(np.uint64)
    width = 1
    while (width + 1) * letter + room <= 64:
        key = (key << np.uint64(letter)) | np.roll(codes, -width).astype(np.uint64)
        width += 1
    while True:
        # Sorting keys that carry their place is several times faster than an indirect sort.
        ordered = np.sort((key << np.uint64(room)) | place)
        places = (ordered & np.uint64((1 << room) - 1)).astype(np.int64)
        if width >= depth:
            return places
        ordered >>= np.uint64(room)
        rank = np.empty(size, np.uint64)
        rank[places] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]]).astype(np.uint64)
        key = (rank << np.uint64(room)) | np.roll(rank, -width)
        width *= 2


def equal_classes(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for each place of the circular text, the same where the next ``length`` codes are equal."""
    size = len(codes)
    places = sorted_places(codes, length)
    before = codes[places - 1]  # the Burrows-Wheeler transform
    step = np.empty(size, np.int64)  # from a suffix to the one that begins a code earlier, both by their rank
    step[np.argsort(before, kind="stable")] = np.arange(size)
    # Ranks with the same code before them in an unbroken row move together.
    run = np.cumsum(np.r_[0, before[1:] != before[:-1]])
    run_first = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    run_last = np.r_[run_first[1:], size] - 1
    parted = np.zeros(size + 1, bool)  # before which ranks the common prefix is shorter than ``length``
    parted[[0, size]] = True
    low, high = np.array([0]), np.array([size - 1])  # ranks whose suffixes share the string that is extended
    for _ in range(length):
        several = run[low] != run[high]
        new_low, new_high = [step[low[~several]]], [step[high[~several]]]
        if several.any():
            low, high = low[several], high[several]
            count = run[high] - run[low] + 1
            owner = np.repeat(np.arange(len(low)), count)
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + run[low][owner]
            first, last = step[np.maximum(run_first[at], low[owner])], step[np.minimum(run_last[at], high[owner])]
            order = np.argsort(first)
            first, last, owner, code = first[order], last[order], owner[order], before[run_first[at]][order]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])]
            new_low.append(first[new])
            new_high.append(last[np.r_[new[1:], True]])
        low, high = np.concatenate(new_low), np.concatenate(new_high)
        fresh = ~parted[high + 1]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        parted[high + 1] = True
    classes = np.empty(size, np.int64)
    classes[places] = np.cumsum(parted[:-1]) - 1
    return classes


def repeated_within(texts: list[bytes], weights: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each text, the ranges of places where a passage begins that has two or more occurrences in all.

    A text stands for as many equal ones as its weight says.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    ends = starts + sizes
    used = np.unique(data)
    code = np.zeros(256, np.uint16)
    code[used] = np.arange(1, len(used) + 1)
    codes = code[data]
    codes[ends] = 0
    classes = equal_classes(codes, length)
    weight = np.repeat(np.array(weights), sizes + 1)
    place = np.arange(len(data)) - np.repeat(starts, sizes + 1)
    begins = place + length <= np.repeat(sizes, sizes + 1)
    total = np.bincount(classes[begins], weight[begins], classes.max() + 1)
    repeated = begins & (total[classes] > 1)
    change = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(ends, change[::2])
    for i, first, end in zip(owner.tolist(), change[::2].tolist(), change[1::2].tolist(), strict=True):
        found[i].append((first - int(starts[i]), end - int(starts[i])))
    return found


def deal_out(texts: DataFrame, gram: int, length: int) -> DataFrame:
    """All runs of passages of ``texts``: id, weight, the least gram's hash, a hash of the run's text, place and passages."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # Long texts are cut so that each passage lies wholly in one piece.
            pieces = [
                (row, at, text[at : at + SCAN_BYTES + length - 1])
                for row, text in enumerate(t.as_py() for t in batch["text"])
                for at in range(0, len(text) - length + 1, SCAN_BYTES)
            ]
            ends = np.cumsum([len(p[2]) for p in pieces]) // SCAN_BYTES
            for block in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(ends)) + 1):
                held = [pieces[i] for i in block]
                if not held:
                    continue
                piece, first, count, gram_hash, again = runs([h[2] for h in held], gram, length)
                run_hash = [
                    xxhash.xxh3_64_intdigest(held[i][2][a:b]) - 2**63
                    for i, a, b in zip(piece.tolist(), first.tolist(), (first + count + length - 1).tolist(), strict=True)
                ]
                row, at = (np.array([h[i] for h in held])[piece] for i in (0, 1))
                own = pa.array(row)
                yield pa.record_batch(
                    [batch["id"].take(own), batch["weight"].take(own), gram_hash, run_hash, at + first, count, again],
                    names=["id", "weight", "gram", "run", "first", "passages", "again"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "weight", "text").mapInArrow(
        scan, f"id {kind}, weight long, gram long, run long, first long, passages long, again boolean"
    )


def expand(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated passages within runs that are sorted by ``gram`` and ``run``, taking whole groups of a gram at a time."""
    block: list[tuple[int, int, int, bytes]] = []

    def solved() -> pa.RecordBatch:
        found = repeated_within([b[3] for b in block], [b[2] for b in block], length)
        rows = [(b[0], b[1], ranges) for b, ranges in zip(block, found, strict=True) if ranges]
        grams, hashes, ranges = zip(*rows, strict=True) if rows else ((), (), ())
        held = pa.array([[{"begin": b, "end": e} for b, e in r] for r in ranges], RANGES)
        return pa.record_batch([pa.array(grams, pa.int64()), pa.array(hashes, pa.int64()), held], names=["gram", "run", "ranges"])

    held = 0
    for batch in slices(batches):
        for row in zip(*(batch[c].to_pylist() for c in ("gram", "run", "weight", "text")), strict=True):
            if block and row[:2] == block[-1][:2]:
                continue  # rows with the same id and text each bring their runs
            if held >= SCAN_BYTES and row[0] != block[-1][0]:
                yield solved()
                block, held = [], 0
            block.append(row)
            held += len(row[3])
    if block:
        yield solved()


def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each id in order, with touching and overlapping ones made one."""
    for batch in batches:
        united = []
        for parts in batch["parts"]:
            whole: list[dict[str, int]] = []
            for begin, end in sorted((r["begin"], r["end"]) for part in parts.as_py() for r in part):
                if whole and begin <= whole[-1]["end"]:
                    whole[-1]["end"] = max(end, whole[-1]["end"])
                else:
                    whole.append({"begin": begin, "end": end})
            united.append(whole)
        yield pa.record_batch([batch["id"], pa.array(united, RANGES)], names=["id", "ranges"])


def repeated_places(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Where passages begin that occur again anywhere: ``id`` and ``ranges`` of places, each less its ``end``.

    ``texts`` has ``id``, ``weight`` (of how many equal texts it stands for) and ``text`` (binary, ``length`` bytes at least).
    """
    spark = texts.sparkSession
    every = stored(spark, deal_out(texts, gram, length))
    # A gram that occurs once deals out only passages that do so too.
    several = every.groupBy("gram").agg(F.sum(F.col("weight") + F.col("again").cast("int")).alias("grams")).where("grams > 1")
    every = stored(spark, every.join(several, "gram", "left_semi").drop("again"))
    distinct = every.groupBy("gram", "run").agg(
        F.sum("weight").alias("weight"), F.min(F.struct("id", "first", "passages")).alias("sample")
    )
    groups = distinct.groupBy("gram").agg(F.sum(F.col("sample.passages") + length).alias("group_bytes"))
    wanted = (
        distinct.join(groups, "gram")
        .groupBy(F.col("sample.id").alias("id"))
        .agg(F.collect_list(F.struct("gram", "run", "weight", "group_bytes", "sample.first", "sample.passages")).alias("runs"))
    )
    place = F.col("piece.first").cast("int") + 1
    pieces = (
        texts.select("id", "text")
        .join(wanted, "id")
        .select("text", F.explode("runs").alias("piece"))
        .select("piece.*", F.substring("text", place, (F.col("piece.passages") + length - 1).cast("int")).alias("text"))
    )
    pieces = stored(spark, pieces.drop("first", "passages"))
    found = (
        pieces.where(F.col("group_bytes") <= group_bytes if gram < length else F.lit(True))
        .repartition("gram")
        .sortWithinPartitions("gram", "run")
        .select("gram", "run", "weight", "text")
        .mapInArrow(lambda batches: expand(batches, length), f"gram long, run long, ranges array<struct<begin: long, end: long>>")
    )
    large = pieces.where(F.col("group_bytes") > group_bytes)
    if gram < length and not large.isEmpty():
        # Longer grams part large groups; grams as long as the passages leave nothing but equal ones together.
        again = large.select(F.struct("gram", "run").alias("id"), "weight", "text")
        longer = length - (length - gram) // 12
        found = found.unionByName(repeated_places(again, length, longer, group_bytes).select("id.gram", "id.run", "ranges"))
    kind = texts.schema["id"].dataType.simpleString()
    moved = F.transform("ranges", lambda r: F.struct((r["begin"] + F.col("first")).alias("begin"), (r["end"] + F.col("first")).alias("end")))
    return (
        every.join(stored(spark, found), ["gram", "run"])
        .groupBy("id")
        .agg(F.collect_list(moved).alias("parts"))
        .mapInArrow(unite, f"id {kind}, ranges array<struct<begin: long, end: long>>")
    )


def without_repeats(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document's text as UTF-8 bytes less all that repeated passages cover, with its size and what was removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A passage
    is any string of ``length`` bytes; it is repeated if it begins at two places
    or more, in one document or in several, overlaps included.  Null counts as
    empty, short texts stay whole, ids may be null or repeated, and repeated
    rows repeat their texts.  An empty table gives no rows.
    """
    text = text_or_empty("text")
    rows = docs.select("doc_id", F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("id"), text.cast("binary").alias("text"))
    long = rows.where(F.length("text") >= length).select("id", F.lit(1).cast("long").alias("weight"), "text")
    repeated = repeated_places(long, length, min(GRAM, length), group_bytes)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, removed, spans = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                data, parts, at, count = text.as_py(), [], 0, 0
                for r in ranges.as_py() or []:
                    if not count or r["begin"] > at:
                        parts.append(data[at : r["begin"]])
                        count += 1
                    at = r["end"] + length - 1  # the last passage goes on from where it begins
                kept.append(b"".join([*parts, data[at:]]))
                removed.append(len(data) - len(kept[-1]))
                spans.append(count)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                names=["doc_id", "kept", "n_removed", "n_spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(repeated, "id", "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, f"doc_id {kind}, kept binary, n_removed long, n_spans long"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages, as sizes and a digest."""
    return without_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
