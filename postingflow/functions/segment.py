"""Segmentation of mixed Chinese and Latin text into tokens.

Text is cut into maximal runs of three classes: CJK ideographs
(U+4E00..U+9FA5), ASCII letters and digits, and everything else. A run of
the last two classes is one token. A CJK run is cut into dictionary words
(made only of CJK characters) and single characters so that the product of
piece weights is greatest: a word weighs freq / total, a single character
missing from the dictionary weighs min_freq / total. Ties go to the cut
whose first differing piece is longer. Tokens concatenate back to the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

RUN_RE = re.compile("([一-龥]+)|([A-Za-z0-9]+)|([^一-龥A-Za-z0-9]+)")
CJK_WORD_RE = re.compile("^[一-龥]+$")
CJK_RUN_RE = re.compile("[一-龥]+")


@dataclass
class Dictionary:
    """CJK words with their frequencies and the normalising constants."""

    freq: dict[str, int]
    total: int
    min_freq: int
    max_len: int

    @classmethod
    def build(cls, words: dict[str, int], total: int, min_freq: int) -> "Dictionary":
        cjk = {w: int(f) for w, f in words.items() if CJK_WORD_RE.match(w)}
        return cls(cjk, int(total), int(min_freq), max((len(w) for w in cjk), default=1))


@dataclass(frozen=True)
class DictionaryFile:
    """A dictionary in one file: its CJK words in code point order, each padded
    to ``width`` characters, then their frequencies.

    Workers map the file into memory and look up the pieces of their own texts,
    so what a worker holds does not grow with the dictionary.
    """

    name: str
    count: int
    width: int
    total: int
    min_freq: int

    @staticmethod
    def block(words: list[str], width: int) -> bytes:
        return np.array(words, dtype=f"<U{width}").tobytes()

    def words_in(self, path: str, texts: Iterable[str]) -> Dictionary:
        """The words of the dictionary file at ``path`` that occur in ``texts``."""
        runs = {run for text in texts for run in CJK_RUN_RE.findall(text)}
        pieces = list({run[i:j] for run in runs for i in range(len(run))
                       for j in range(i + 1, min(i + self.width, len(run)) + 1)})
        found = {}
        if pieces and self.count:
            words, freqs = _mapped(path, self.count, self.width)
            wanted = np.array(pieces, dtype=words.dtype)
            at = np.minimum(np.searchsorted(words, wanted), self.count - 1)
            known = words[at] == wanted
            found = dict(zip(wanted[known].tolist(), freqs[at[known]].tolist()))
        return Dictionary(found, self.total, self.min_freq, self.width)


@lru_cache(maxsize=4)
def _mapped(path: str, count: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = np.memmap(path, dtype=f"<U{width}", mode="r", shape=count)
    return words, np.memmap(path, dtype="<i8", mode="r", offset=words.nbytes, shape=count)


def _cut_cjk(run: str, d: Dictionary) -> list[str]:
    """Best cut of one CJK run, by dynamic programming from the end.

    Scores are compared in logs; near-ties are settled exactly with integer
    products so that the longer-first-piece rule decides real ties only.
    """
    n = len(run)
    log_total = math.log(d.total)
    best = [0.0] * (n + 1)
    exact: list[tuple[int, int]] = [(1, 0)] * (n + 1)  # product of freqs, pieces
    step = [1] * (n + 1)
    for i in range(n - 1, -1, -1):
        chosen = -1
        chosen_score = 0.0
        chosen_exact = (0, 0)
        for length in range(min(d.max_len, n - i), 0, -1):
            piece = run[i : i + length]
            f = d.freq.get(piece)
            if f is None:
                if length != 1:
                    continue
                f = d.min_freq
            score = math.log(f) - log_total + best[i + length]
            num, k = exact[i + length]
            cand_exact = (num * f, k + 1)
            if chosen < 0:
                better = True
            elif abs(score - chosen_score) > 1e-9 * max(1.0, abs(score)):
                better = score > chosen_score
            else:
                # a / T^ka > b / T^kb  <=>  a * T^kb > b * T^ka
                a, ka = cand_exact
                b, kb = chosen_exact
                better = a * d.total**kb > b * d.total**ka
            if better:
                chosen, chosen_score, chosen_exact = length, score, cand_exact
        best[i], exact[i], step[i] = chosen_score, chosen_exact, chosen
    out, i = [], 0
    while i < n:
        out.append(run[i : i + step[i]])
        i += step[i]
    return out


def segment(text: str | None, d: Dictionary) -> list[str] | None:
    if text is None:
        return None
    tokens: list[str] = []
    for m in RUN_RE.finditer(text):
        if m.group(1):
            tokens.extend(_cut_cjk(m.group(1), d))
        else:
            tokens.append(m.group(0))
    return tokens
