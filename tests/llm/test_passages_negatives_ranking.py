"""Repeated passages, hard negatives and ranked search against brute force on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlake.llm import ranked, repeats


def without_repeats_by_counting(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(x for x, g in zip(b, gone, strict=True) if not g), sum(gone), len(re.findall(b"\1+", gone))


@pytest.mark.parametrize(("length", "group_bytes"), [(200, 1 << 20), (40, 1 << 20), (40, 300)])
def test_repeated_passages(spark, length, group_bytes):
    """The small group size makes most groups be dealt out again by longer grams."""
    rng = random.Random(length)
    words = ["alpha", "be", "gamma", "d", "épsilon", "a\0b"] + [f"w{i}" for i in range(50)]
    shared = " ".join(rng.choices(words, k=60))
    texts = []
    for i in range(120):
        text = " ".join(rng.choices(words, k=rng.randint(0, 60)))
        if i % 3 == 0:
            text = text[: len(text) // 2] + shared + text[len(text) // 2 :]
        texts.append(rng.choice(texts) if i % 10 == 9 else text)
    texts += [None, "", "a" * 300, "a" * 9000, "ab" * 400, "x" * length, "y" * (length - 1), "y" * (length - 1)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("gram", F.lit("clash")).repartition(5)
    got = Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(docs, length, group_bytes).collect())
    expected = without_repeats_by_counting([t for _, t in rows], length)
    assert got == Counter((doc_id, *e) for (doc_id, _), e in zip(rows, expected, strict=True))
    assert repeats.without_repeats(docs.limit(0), length).count() == 0


def test_very_long_text_is_worked_on_in_pieces(spark):
    rng = random.Random(2)
    long = "".join(rng.choices("abcdefgh", k=3 * repeats.SCAN_BYTES))
    copied = long[repeats.SCAN_BYTES - 300 : repeats.SCAN_BYTES + 300]  # lies across the border of two pieces
    docs = spark.createDataFrame([(1, long), (2, "start" + copied)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert bytes(got[1].kept).decode() == long.replace(copied, "") and bytes(got[2].kept) == b"start"


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_scoring_all(docs, items, count):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    held = [(doc_id, Counter(TERM.findall(text.translate(small)))) for doc_id, text in docs if text and doc_id is not None]
    held = [(doc_id, bag, sum(bag.values())) for doc_id, bag in held if bag]
    number, total = len(held), sum(size for *_, size in held)
    found = Counter(t for _, bag, _ in held for t in bag)
    for item_id, text in set(items):
        scores = []
        for doc_id, bag, size in held:
            length = 10 + 90 * size * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * found[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * length))
                for t in set(TERM.findall((text or "").translate(small)))
                if t in bag
            )
            scores += [(-score, doc_id)] if score > 0 else []
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1))


@pytest.mark.parametrize("pass_terms", [100_000, 20])
def test_ranked_documents(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranked, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(ranked, "SHARD_DOCS", 150)
    monkeypatch.setattr(ranked, "CLUSTER_DOCS", 8)
    rng = random.Random(7)
    words = ["the", "The", "a", "été", "ÉTÉ", "x1", "日本", "KK"] + [f"t{i}" for i in range(300)]
    weights = [60, 30, 40, 9, 5, 5, 5, 5] + [300 / (i + 1) for i in range(300)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randint(0, 80)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "!?"), (None, "the t1"), (5, docs[5][1]), (403, "t1 " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)] + [(25, None), (26, "unknownword"), (27, "the the THE")]
    items.append(items[0])
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("query", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = Counter(tuple(r) for r in ranked.rank_documents(frame, asked).collect())
    assert got == Counter(ranked_by_scoring_all(docs, items, 10))
    assert ranked.rank_documents(frame.limit(0), asked).count() == ranked.rank_documents(frame, asked.limit(0)).count() == 0
