"""Token ids of whole texts, with each distinct word tokenized once per worker.

White space always ends a token in the vocabularies served here, so the ids of
a text are the ids of its words, one after another.  Natural text repeats its
words, and looking a word up is far cheaper than tokenizing it again.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from array import array

from martlake.llm.common import LONG_WORD

# A Latin word with trailing punctuation: case folding and composition cannot
# depend on its surroundings, so letters and punctuation go straight to the model.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=-@\[-`{-~]*)")
MAX_WORDS = 400_000  # of ``LONG_WORD`` characters at most: some 200 MB


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _ByteLetters(dict):
    """Maps a character's code to the letters that stand for its UTF-8 bytes in the vocabulary."""

    def __init__(self) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self._split = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        letters = self[code] = "".join(part for part, _ in self._split.pre_tokenize_str(chr(code)))
        return letters


class WordIds(dict):
    """word -> its ids as little-endian unsigned 32-bit bytes; filled on demand, bounded in size."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _ByteLetters()
        self._parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """Ids of one lower-case run of letters or of punctuation."""
        ids = self._parts.get(part)
        if ids is None:
            tokens = self._tokenizer.model.tokenize(part.translate(self._letters))
            ids = _packed([t.id for t in tokens])
            if len(part) <= LONG_WORD:
                self._parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            ids = (self._part(letters.lower()) if letters else b"") + (self._part(marks) if marks else b"")
        else:
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONG_WORD:  # in text without spaces a word can be a whole paragraph
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit bytes."""
        if len(self) > MAX_WORDS or len(self._parts) > MAX_WORDS:
            self.clear()
            self._parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def word_ids(path: str | None = None) -> WordIds:
    """The worker's shared lookup for a ``tokenizers`` file (default: in ``TOKENIZER_DIR``)."""
    return WordIds(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
