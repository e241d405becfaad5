"""Token ids of texts, each distinct word encoded once per worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Spark runs one worker per core; threads inside each would only compete.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

#: Bytes of remembered words per worker before its memory is emptied, and what a word takes besides its text.
REMEMBERED_BYTES = 96 << 20
_WORD_BYTES = 160
#: Characters of text cut into words at a time; a longer text is taken alone.
CHUNK_CHARACTERS = 1 << 20
#: New words encoded at a time.
NEW_WORDS = 10_000
#: White space and control characters other than blanks and line feeds. They include the mark below.
_OTHER_SPACE = r"[^\PZ ]|[\x00-\x09\x0b-\x1f\x7f-\x{9f}]"
_CUT = "\x1f"
_PROBES = ("A  bc,\n\nd e.f", "x y.\nZ\n", " it's 12. ", "\n \n q!!")


def _words(texts: pa.Array) -> pa.Array:
    """Each text as a list of words that begin with the white space before them.

    A single line feed before a letter, and ASCII punctuation but apostrophes
    between a letter and white space, are words of their own.
    """
    for old, new in ((" ", _CUT + " "), ("\n", _CUT + "\n"), (" " + _CUT, " "), ("\n" + _CUT, "\n")):
        texts = pc.replace_substring(texts, old, new)
    texts = pc.replace_substring_regex(texts, _CUT + r"\n(\pL)", _CUT + "\n" + _CUT + r"\1")
    texts = pc.replace_substring_regex(texts, r"(\pL)([!-&(-/:-@[-`{-~]+)" + _CUT, r"\1" + _CUT + r"\2" + _CUT)
    return pc.split_pattern(texts, _CUT)


class Encoder:
    """Encodes texts with a tokenizer file whose pieces never cross from a word to the next blank.

    Byte-level and word-level BPE tokenizers split a text at white space
    before merging, so the ids of a text are those of its words. The constructor checks
    this on short probes, and texts with unusual white space are encoded whole.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # For each word, where its ids start (upper 32 bits) and how many there are.
        self._known: dict[str, int] = {}
        self._ids = bytearray()
        self._characters = 0
        self._by_word = list(self._from_words(list(_PROBES))) == self._whole(_PROBES)

    @staticmethod
    @lru_cache(maxsize=2)
    def of(path: str) -> Encoder:
        """The worker's encoder for a tokenizer file."""
        return Encoder(path)

    def _whole(self, texts: Iterable[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _from_words(self, texts: list[str]) -> Iterator[bytes]:
        lists = _words(pa.array(texts, pa.large_string()))
        coded = lists.flatten().dictionary_encode()
        starts, sizes = self._places(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        per_word = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(per_word)))
        # Each id's place among the remembered ids, for all texts at once.
        places = np.repeat(starts[codes] - ends[:-1], per_word)
        places += np.arange(ends[-1])
        joined = np.frombuffer(self._ids, "<u4")[places].tobytes()
        bounds = (4 * ends[lists.offsets.to_numpy()]).tolist()
        return (joined[a:b] for a, b in pairwise(bounds))

    def _places(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in the remembered ids, and how many there are."""
        if _WORD_BYTES * len(self._known) + len(self._ids) + self._characters > REMEMBERED_BYTES:
            self._known, self._ids, self._characters = {}, bytearray(), 0
        places = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        for at in range(0, len(new), NEW_WORDS):
            some = new[at:at + NEW_WORDS].tolist()
            for i, ids in zip(some, self._whole(words[i] for i in some)):
                places[i] = self._known[words[i]] = len(self._ids) // 4 << 32 | len(ids) // 4
                self._ids += ids
                self._characters += len(words[i])
        return places >> 32, places & 0xFFFFFFFF

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        waiting, size = [], 0
        for text in texts:
            text = text or ""
            if waiting and size + len(text) > CHUNK_CHARACTERS:
                yield from self._encoded(waiting)
                waiting, size = [], 0
            waiting.append(text)
            size += len(text)
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        unusual = pc.match_substring_regex(pa.array(texts, pa.large_string()), _OTHER_SPACE).to_pylist()
        plain = [self._by_word and not u for u in unusual]
        by_word = self._from_words([t for t, p in zip(texts, plain) if p])
        for text, is_plain in zip(texts, plain):
            yield next(by_word) if is_plain else self._whole([text])[0]
