"""Score the quality of whole texts with pooled random-indexing word vectors and a small network.

Every word starts with a fixed sparse random vector.  One pass over the whole
corpus adds up, for each word, the random vectors of its neighbours, so words
used alike get alike vectors.  A document is the mean of its word vectors and
of the vectors of its words' shapes (case, punctuation, immediate repeats).  A
two-layer network trained on labelled documents turns that into a logit; a
temperature fitted on documents kept apart turns the logit into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martlake.llm.common import LONG_WORD, read_table, slices, text_or_empty

WORDS, SHAPES, SIZE = 8192, 256, 32  # rows of the word table and of the shape table; length of a vector
REPEAT = 0  # the shape of a word that equals the one before it
BLOCK = 100_000  # words whose vectors are in memory at once
MAX_LABELLED = 20_000  # labelled documents used for training


def index_vectors(rows: int, seed: int) -> np.ndarray:
    """Fixed sparse random vectors with entries -1, 0 and 1."""
    return np.random.default_rng(seed).choice([-1, 0, 0, 0, 1], (rows, SIZE)).astype(np.float32)


class _Codes(dict):
    """word -> place in the word table * SHAPES + place in the shape table.

    The shape is the word with A (capitals), 9 (a number) or a in place of all between its outer marks.
    """

    def __missing__(self, word: str) -> int:
        inner = word.strip(punctuation)
        kind = "A" if len(inner) > 1 and inner.isupper() else "9" if inner.isdecimal() else "a" if inner else ""
        shape = kind.join(word.split(inner, 1)) if inner else word
        place = zlib.crc32((inner.lower() or word).encode("utf-8", "replace")) % WORDS
        code = place * SHAPES + 1 + zlib.crc32(shape.encode("utf-8", "replace")) % (SHAPES - 1)
        if len(word) <= LONG_WORD:  # longer ones are rare and would fill the memory
            self[word] = code
        return code


_codes = _Codes()


def _text_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of ``text`` in the word table and in the shape table."""
    if len(_codes) > 400_000:
        _codes.clear()
    found = np.fromiter(map(_codes.__getitem__, text.split()), np.int32)
    shapes = found % SHAPES
    shapes[1:][found[1:] == found[:-1]] = REPEAT
    return found // SHAPES, shapes


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The word table: each word's own random vector plus the mean of its neighbours', over all rows of ``docs``.

    The table has a fixed size, so tasks send bounded sums and the driver
    receives ``WORDS`` rows, however large the corpus.
    """
    index = index_vectors(WORDS, 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros((SIZE, WORDS + 1)), np.zeros(WORDS + 1, np.int64)
        gap = np.full(2, WORDS, np.int32)
        around = np.vstack([index, np.zeros((1, SIZE), np.float32)])
        for batch in slices(batches):
            # A text's words stand between two places for "no word", whose vector is zero.
            words = np.concatenate([gap, *(x for t in batch[0].to_pylist() for x in (_text_codes(t)[0], gap))])
            for at in range(2, len(words), BLOCK):
                near = around[words[at - 2 : at + BLOCK + 2]]
                context = near[:-4] + near[1:-3] + near[3:-1] + near[4:]
                own = words[at : at + len(context)]
                for i in range(SIZE):
                    sums[i] += np.bincount(own, context[:, i], WORDS + 1)
                seen += np.bincount(own, minlength=WORDS + 1)
        yield pa.record_batch(
            [pa.array(np.arange(WORDS, dtype=np.int32)), *(pa.array(c[:WORDS]) for c in (seen, *sums))],
            names=["place", "seen", *columns],
        )

    columns = [f"v{i}" for i in range(SIZE)]
    partial = docs.select(text_or_empty(text)).mapInArrow(
        add_up, "place int, seen long, " + ", ".join(f"{c} double" for c in columns)
    )
    rows = partial.groupBy("place").agg(F.sum("seen"), *(F.sum(c) for c in columns)).collect()
    table = index.copy()
    for place, seen, *sums in rows:
        table[place] += np.array(sums, np.float32) / max(seen, 1)
    return table


@dataclass
class QualityModel:
    """Everything that scoring needs; of fixed size."""

    words: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0
    base_logit: float = 0.0  # the logit of every text, when the labels could not train a network

    def pooled(self, text: str) -> np.ndarray:
        """Means of the word vectors and of the shape vectors of a whole text; zeros without words."""
        words, shapes = _text_codes(text)
        if not len(words):
            return np.zeros(2 * SIZE, np.float32)
        by_word = np.zeros(SIZE)
        for at in range(0, len(words), BLOCK):
            by_word += self.words[words[at : at + BLOCK]].sum(0)
        by_shape = np.bincount(shapes, minlength=SHAPES) @ _SHAPE_VECTORS
        return (np.concatenate([by_word, by_shape]) / len(words)).astype(np.float32)

    def logits(self, features: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(features), self.base_logit)
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text."""
        features = np.array([self.pooled(t) for t in texts]).reshape(len(texts), 2 * SIZE)
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -60, 60)))


_SHAPE_VECTORS = index_vectors(SHAPES, 2)


def fit(model: QualityModel, features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 1500) -> None:
    """Train the network by Adam on four fifths of the rows, and the temperature on the others."""
    good = labels.sum()
    if not len(labels) or good in (0, len(labels)):
        model.base_logit = float(np.log((good + 1) / (len(labels) - good + 1)))
        return
    rng = np.random.default_rng(0)
    model.mean, model.spread = features.mean(0), features.std(0) + 1e-3
    apart = rng.random(len(labels)) < 0.2
    x, y = (features[~apart] - model.mean) / model.spread, labels[~apart]
    layers = [rng.normal(0, 0.1, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 512)
        h = np.tanh(x[rows] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(h @ layers[2] + layers[3]))) - y[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (1 - h**2)
        gradients = [x[rows].T @ back, back.sum(0), h.T @ error, np.array([error.sum()])]
        for k, g in enumerate(gradients):
            g = g + 1e-4 * layers[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            layers[k] = layers[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model.layers = layers
    if apart.any():
        logits, y = model.logits(features[apart]), labels[apart]
        choices = np.exp(np.linspace(np.log(0.25), np.log(8), 60))
        losses = [np.mean(np.logaddexp(0, logits / t) - y * logits / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from at most ``max_labelled`` labelled ones.

    Labels other than 0 and 1, null ids and held-out documents are ignored;
    of contradicting labels the more frequent counts.  Without both labels
    every text scores the share of good ones.
    """
    model = QualityModel(word_vectors(docs), np.zeros(2 * SIZE), np.ones(2 * SIZE))
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), "quality")
        .where(F.col("labelled").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("labelled")))
        .groupBy("labelled")
        .agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(max_labelled)
    )

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pooled = pa.array([model.pooled(t) for t in batch[1].to_pylist()], pa.list_(pa.float32()))
            yield pa.record_batch([batch[0], pooled], names=["label", "pooled"])

    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    matched = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("label", "text")
    # Ids may be repeated, so the number of rows is bounded too, after the texts are reduced to vectors.
    rows = matched.mapInArrow(pool, "label double, pooled array<float>").limit(2 * max_labelled).toArrow()
    features = np.array(rows["pooled"].to_pylist(), np.float64).reshape(rows.num_rows, 2 * SIZE)
    fit(model, features, rows["label"].to_numpy())
    return model


def with_score(docs: DataFrame, model: QualityModel, least: float | None = None) -> DataFrame:
    """``docs`` with a last column ``score``; only rows that score at least ``least``, if given.

    ``docs`` needs ``text``, of which null counts as empty; all other columns
    are carried along unread.  A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores([t or "" for t in batch[at].to_pylist()])
            scored = pa.record_batch([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])
            yield scored if least is None else scored.filter(pa.array(scores >= least))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels"))
    return with_score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
