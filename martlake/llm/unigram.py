"""Encode texts as the most probable pieces of a SentencePiece vocabulary, and decode them.

The pieces lie in a double-array trie over UTF-8 bytes.  For each word, a
Viterbi pass over the trie finds the split with the highest sum of log scores.
Characters that no piece covers become byte pieces.  Spaces are written as the
marker ``▁``, with one in front of the text, and turned back when decoding.
"""

from __future__ import annotations

import functools
import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import LONG_WORD, read_table, slices, text_or_empty

SPACE = "▁"
# No piece reaches over the end of a word or a line, so each such unit is split on its own.
_UNITS = re.compile(r"\n|▁+[^▁\n]*|[^▁\n]+")
_SPACED = re.compile(r" +[^ ]*")
MAX_WORDS = 400_000


class DoubleArrayTrie:
    """Byte strings -> values.  A node's child for byte ``b`` is at ``base[node] + b``, if ``check`` there names the node."""

    def __init__(self, entries: dict[bytes, int]) -> None:
        self.base, self.check, self.value = array("i", [1]), array("i", [-1]), array("i", [-1])
        keys = sorted(entries)
        free = 256  # the first place that may be free; those below 256 are out of reach of most bytes
        roomy = 256  # below, there is hardly room for several children at once
        waiting = [(0, 0, 0, len(keys))]  # node, depth, and the range of keys below it
        while waiting:
            node, depth, first, last = waiting.pop()
            if first < last and len(keys[first]) == depth:
                self.value[node] = entries[keys[first]]
                first += 1
            if first == last:
                continue
            starts: list[int] = []
            codes: list[int] = []
            for i in range(first, last):
                if not codes or keys[i][depth] != codes[-1]:
                    starts.append(i)
                    codes.append(keys[i][depth])
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base = first_try = (free if len(codes) == 1 else max(free, roomy)) - codes[0]
            while any(base + c < len(self.check) and self.check[base + c] >= 0 for c in codes):
                base += 1
            if base - first_try > 50:
                roomy = base + codes[0]
            self._grow(base + 256)
            self.base[node] = base
            for code, start, end in zip(codes, starts, [*starts[1:], last], strict=True):
                self.check[base + code] = node
                waiting.append((base + code, depth + 1, start, end))

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base.extend([1] * more)
            self.check.extend([-1] * more)
            self.value.extend([-1] * more)


def log_scores(scores: list[float]) -> list[float]:
    """The pieces' log probabilities.

    Vocabularies built by merging store minus the merge rank instead.  By
    Zipf's law the piece of rank r then has a probability in proportion to
    1 / (r + 1).
    """
    if min(scores) > -1000:
        return scores
    total = math.log(sum(1 / (1 - s) for s in scores))
    return [-math.log(1 - s) - total for s in scores]


class Unigram:
    """A vocabulary file, ready to encode and decode.  Each distinct word is split once, in bounded memory."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        self.byte_ids = {int(names[i][1:-1], 16): i for i in every if model.is_byte(i)}
        plain = [
            i
            for i in every
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        self.scores = dict(zip(plain, log_scores([model.get_score(i) for i in plain]), strict=True))
        self.unknown_score = min(self.scores.values()) - 10
        self.unknown_id = model.unk_id()
        self.trie = DoubleArrayTrie({names[i].encode(): i for i in plain})
        surfaces = [b"" if model.is_control(i) else names[i].encode() for i in every]
        for byte, i in self.byte_ids.items():
            surfaces[i] = bytes([byte])
        self._surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self._sizes = np.array([len(x) for x in surfaces])
        self._places = np.cumsum(self._sizes) - self._sizes
        apart = all(_UNITS.fullmatch(names[i]) for i in plain)
        self._units = _UNITS.findall if apart else lambda text: [text] if text else []
        self._words: dict[str, bytes] = {}
        self._letters = {names[i] for i in plain if len(names[i]) == 1}
        self._base, self._check, self._value = (np.array(x) for x in (self.trie.base, self.trie.check, self.trie.value))
        self._score = np.full(len(names) + 1, -np.inf)  # the last place stands for "no piece ends here"
        self._score[plain] = [self.scores[i] for i in plain]

    def split(self, unit: str) -> list[int]:
        """The ids of the split of ``unit`` with the highest total score; of equal ones, that with the longest last piece."""
        data = unit.encode("utf-8", "replace")
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best = [-math.inf] * (len(data) + 1)
        came: list[tuple[int, int]] = [(0, 0)] * (len(data) + 1)
        best[0] = 0.0
        start = 0
        while start < len(data):
            after = start + 1  # the end of the character
            while after < len(data) and data[after] & 0xC0 == 0x80:
                after += 1
            node, so_far, known = 0, best[start], False
            for end in range(start, len(data)):
                child = base[node] + data[end]
                if child >= len(check) or check[child] != node:
                    break
                node = child
                piece = value[node]
                if piece >= 0:
                    known = known or end + 1 == after
                    total = so_far + scores[piece]
                    if total > best[end + 1]:
                        best[end + 1], came[end + 1] = total, (start, piece)
            if not known and so_far + self.unknown_score > best[after]:
                best[after], came[after] = so_far + self.unknown_score, (start, self.unknown_id)
            start = after
        ids: list[int] = []
        end = len(data)
        while end:
            start, piece = came[end]
            if piece == self.unknown_id and self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(data[start:end]))
            else:
                ids.append(piece)
            end = start
        return ids[::-1]

    def split_many(self, units: list[str]) -> list[bytes]:
        """What ``split`` gives for each unit, as packed ids: one pass over all of them, byte by byte.

        Every character must be a piece itself.
        """
        encoded = [u.encode() for u in units]
        lengths = np.array([len(e) for e in encoded])
        width, every = int(lengths.max()), np.arange(len(units))
        data = np.zeros((len(units), width), np.int32)
        data[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(encoded), np.uint8)
        data = np.ascontiguousarray(data.T)
        best = np.full((width + 1, len(units)), -np.inf)
        best[0] = 0
        from_start, by_piece = np.zeros(best.shape, np.int32), np.zeros(best.shape, np.int32)
        for start in range(width):
            rows = every[best[start] > -np.inf]
            node, so_far = np.zeros(len(rows), np.int32), best[start, rows]
            for end in range(start, width):
                child = self._base[node] + data[end, rows]
                there = (self._check[child] == node) & (lengths[rows] > end)
                rows, node, so_far = rows[there], child[there], so_far[there]
                if not len(rows):
                    break
                piece = self._value[node]
                total = so_far + self._score[piece]
                better = total > best[end + 1, rows]
                rows_better = rows[better]
                best[end + 1, rows_better] = total[better]
                from_start[end + 1, rows_better] = start
                by_piece[end + 1, rows_better] = piece[better]
        steps = []
        ends = lengths.copy()
        while len(rows := every[ends > 0]):
            steps.append((rows, by_piece[ends[rows], rows]))
            ends[rows] = from_start[ends[rows], rows]
        counts = np.bincount(np.concatenate([rows for rows, _ in steps]), minlength=len(units))
        after = np.cumsum(counts)
        ids = np.zeros(after[-1], np.int32)
        for back, (rows, pieces) in enumerate(steps, 1):
            ids[after[rows] - back] = pieces
        packed = ids.tobytes()
        return [packed[4 * (b - n) : 4 * b] for n, b in zip(counts.tolist(), after.tolist(), strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Split words, each of which follows a space."""
        short = [w for w in words if len(w) <= 40 and self._letters.issuperset(w)]
        if short:
            self._words.update(zip(short, self.split_many([SPACE + w for w in short]), strict=True))
        for word in words.difference(short):
            units = self._units(SPACE + word.replace(" ", SPACE))
            self._words[word] = array("i", [i for u in units for i in self.split(u)]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text; none for an empty one."""
        known = self._words
        if len(known) > MAX_WORDS:
            known.clear()
        # A run of spaces stays with the word after it, less the one that precedes every word.
        words = [
            [] if not t else [w[1:] for w in _SPACED.findall(" " + t)] if "  " in t or t[0] == " " else t.split(" ")
            for t in texts
        ]
        if unseen := set().union(*words).difference(known):
            self._learn(unseen)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
        for word in unseen:
            if len(word) > LONG_WORD:  # in text without spaces a word can be a whole paragraph
                del known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``.  Bytes that are no UTF-8 become replacement characters."""
        sizes = self._sizes[ids]
        shift = self._places[ids] - (np.cumsum(sizes) - sizes)
        data = self._surfaces[np.repeat(shift, sizes) + np.arange(sizes.sum())]
        text = data.tobytes().decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def unigram(path: str | None = None) -> Unigram:
    """The worker's shared vocabulary (default: ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``)."""
    return Unigram(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, the ``ids`` of its whole text, their number, and whether decoding them restores the text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no ids.  Each row is encoded by itself, so repeated
    rows and null ids are kept.  Only a text that holds the marker ``▁``
    itself is not restored: it comes back as a space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = unigram(vocabulary)
        for batch in slices(batches, 64):
            texts = batch[1].to_pylist()
            ids = model.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch[0],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(ends), pa.int32()),
                    pa.array([model.decode(i) == t for i, t in zip(ids, texts, strict=True)]),
                ],
                names=["doc_id", "ids", "n_ids", "restored"],
            )

    chosen = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return chosen.mapInArrow(encode, "doc_id long, ids array<int>, n_ids int, restored boolean")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as ids of the 32,000-piece vocabulary."""
    return encode_documents(read_table(spark, source_dir, "documents"))
