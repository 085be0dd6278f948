"""Copies, licences, archives and nearest vectors against brute force on small rows."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from martlake.llm import exactdup, licences, neardup, neighbours, warc

SCHEMA = "doc_id long, text string"


def test_equal_texts(spark):
    long = " ".join(f"word{i} ends here." for i in range(2000))
    rows = [
        (5, "a b"), (3, "ab"), (4, "a  b"), (7, "a b"), (1, None), (2, ""), (None, " \n"), (8, long), (9, long + "!"),
        (10, long.replace(" ", "\n")), (11, "same"), (11, "same"), (11, "other"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("clash"))
    for bits in (64, 2):  # with two bits nearly all chunks share identifiers
        got = exactdup.equal_texts(docs, bits).collect()
        assert len(got) == len(rows)
        groups = {(r.doc_id, r.keep_id, r.group_size) for r in got}
        assert {(5, 4, 3), (3, 4, 3), (4, 4, 3), (7, 7, 1), (1, None, 3), (8, 8, 2), (10, 8, 2), (9, 9, 1)} <= groups
        assert sum(r.kept for r in got) == len({r.text_sha256 for r in got}) == 7
    kept = exactdup.without_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([4, 7, None, 8, 9, 11, 11])
    assert exactdup.equal_texts(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_overlap():
    rng = random.Random(3)
    misses = []
    for _ in range(80):
        base = {rng.getrandbits(63): rng.choice([1, 1, 2, 5, 40]) for _ in range(80)}
        other = {k: w if rng.random() < 0.7 else w + 7 for k, w in base.items()}
        bags = [(np.array(sorted(d), np.uint64), np.array([d[k] for k in sorted(d)])) for d in (base, other)]
        exact = sum(map(min, base.values(), other.values())) / sum(map(max, base.values(), other.values()))
        assert abs(neardup.overlap(*bags) - exact) < 1e-12
        one, two = neardup.signatures(bags)
        misses.append((one == two).mean() - exact)
    assert abs(np.mean(misses)) < 0.015 and np.std(misses) < 0.05


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for size, copies, edits in ((200, 40, 5), (150, 12, 3), (60, 3, 1), (4, 3, 0), (300, 1, 0), (90, 30, 2)):
        base = rng.choices(words, k=size)
        for _ in range(copies):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(own))
    texts += [" ".join(rng.choices(words, k=50)) for _ in range(30)] + ["", None, " ", texts[0], texts[0].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("node", F.lit("clash"))

    def bag(text):
        own = (text or "").lower().split()
        return Counter(tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1))))

    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            either = sum((bags[i] | bags[j]).values())
            if not either or sum((bags[i] & bags[j]).values()) / either >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = neardup.near_copies(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(group))
    assert sorted(r.doc_id for r in got if r.kept) == sorted(set(group))
    assert neardup.without_near_copies(docs).count() == len(set(group))
    assert neardup.near_copies(docs.limit(0)).count() == 0


def test_licences_follow_the_order_of_their_sentences(spark):
    rules = {"A": [["One may use this.", "Two must keep that."]], "B": [["Released under the B License"]]}
    rows = [
        (1, "Intro.\nONE may use this!  Other words.\nTwo must keep  that."),
        (2, "Two must keep that. One may use this."),
        (3, "Text. Released under the B license\nReleased under the B License."),
        (4, "It was not released under the B License of old."),
        (5, None), (None, "Released under the B License"), (6, ""),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("sentence", F.lit("clash"))
    got = licences.find_licences(docs, rules).collect()
    assert {(r.doc_id, r.licence, r.times) for r in got} == {(1, "A", 1), (3, "B", 2), (None, "B", 1)}
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for _ in range(300):
        runs = [sorted(rng.choices(range(20), k=rng.randint(0, 6))) for _ in range(rng.randint(0, 9))]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_archives_are_read_back_in_order(spark):
    big = "<p>é</p>" * 200
    rows = [
        (1, "http://www.b.example/x", big), (2, "http://a.example/", big), (3, None, None), (4, "HTTP://A.example:80/?q=1#f", "small"),
        (5, "http://a.example/", "small"), (6, "no url", ""), (None, "http://a.example/", big), (7, "http://b.example/x", big),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    archives = warc.write_archives(pages.withColumn("captured", F.timestamp_seconds("page_id")))
    records = {(r.archive, r.start): r for r in warc.read_archives(archives, payloads=True).collect()}
    lines = sorted(warc.capture_history(archives, 3).collect(), key=lambda r: r.place)
    assert [(r.url_key, r.captured) for r in lines] == sorted((r.url_key, r.captured) for r in lines)
    got = {line.page_id: records[line.archive, line.start] for line in lines}
    assert len(lines) == len(rows)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 7, 2: 7, None: 7}
    assert got[7].payload == bytearray(big.encode()) and got[1].payload is None
    assert got[1].payload_bytes == len(big.encode()) and got[3].payload_bytes == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    vectors[100:400] = vectors[100]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(6000, None), (6050, [0.0] * 16), (6100, [float("nan")] * 16), (6150, [1.0, None] * 8), (6200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("part", F.lit("clash"))
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    units = neighbours.unit_rows(vectors)
    hits = 0
    assert sorted(got) == list(range(0, 6000, 50))
    for query, found in got.items():
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(6000), -scores))[:5]) & set(found))
    assert hits / (5 * len(got)) >= 0.9
    assert got[200] == [100, 101, 102, 103, 104]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_stages_take_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6), (2, "a", 7, 8), (2, "a", 7, 8)], "doc_id long, text string, kept_id int, Kept_Hash int")
    kept = exactdup.without_copies(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a", 5, 6)]
    assert neardup.without_near_copies(docs).columns == docs.columns


def test_archives_take_any_page_id(spark, tmp_path):
    rows = [(i, "http://a.example/", "x" * 1500) for i in (1, 2**40, 2**62, -5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "full" / "pages.parquet"))
    got = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path / "full")).collect()}
    assert got == {2**62: ("response", None)} | {i: ("revisit", 2**62) for i in (1, 2**40, -5)}
    pages.limit(0).write.parquet(str(tmp_path / "empty" / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path / "empty")).count() == 0


def test_repeated_vectors_have_neighbours_of_their_own(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)]
    rows += [rows[0], rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") == 0).collect()
    assert len(got) == 10 and Counter(r["rank"] for r in got) == Counter({i: 2 for i in range(1, 6)})
    assert all(r.vec_id == 0 and abs(r.score - 1) < 1e-12 for r in got if r["rank"] == 1)
