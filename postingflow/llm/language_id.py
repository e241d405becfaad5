"""Language identification by hierarchical discrimination.

The family of a text's language is predicted first. Within the family,
one-versus-one linear support vector machines tell the closely related
languages apart; the language that wins most duels is the answer.

Texts are represented by hashed letter trigrams of the whole text. The fit
reads about ``PER_LANGUAGE`` documents of each language, and never more than twice as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.tables import from_texts

PER_LANGUAGE = 400
BUCKETS = 1 << 12
UNDETERMINED = "und"
#: Families of closely related languages, by ISO 639-1 code. Others are a family each.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def trigrams(text: str) -> np.ndarray:
    """Unit vector of square-rooted trigram counts, over lower-cased letters."""
    octets = _LETTER[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    mixed = (octets[:-2] * 0x9E3779B1 ^ octets[1:-1] * 0x85EBCA6B ^ octets[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def linear_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights (the last is the bias) of a squared-hinge support vector machine.

    Both classes weigh the same, however many rows each has.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (rows @ ahead))
        gradient = penalty * ahead - 2 * (rows.T @ (share * slack * signs))
        moved = ahead - gradient / (4 + penalty)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class LanguageModel:
    """Fitted machines: one per family, and one per pair of languages in a family."""

    families: dict[str, np.ndarray]
    members: dict[str, list[str]]
    duels: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 without letters or without a fitted language."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        row = np.append(trigrams(text), np.float32(1))
        chance = lambda margin: float(1 / (1 + np.exp(-4 * np.clip(margin, -10, 10))))
        margins = {family: float(row @ w) for family, w in self.families.items()}
        family = max(margins, key=margins.get)
        votes = {lang: 1.0 for lang in self.members[family]}
        for a, b in combinations(self.members[family], 2):
            first = chance(row @ self.duels[a, b])
            votes[a] *= first
            votes[b] *= 1 - first
        best = max(votes, key=votes.get)
        return best, min(1.0, chance(margins[family]) * votes[best])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows with a null in either are left out.

    About ``PER_LANGUAGE`` rows of each language are drawn by a hash of their place in the
    table, so repeated ids weigh no more than others and no task sorts a language.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, {}, {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, PER_LANGUAGE / n))])
    drawn = labelled.withColumn("place", F.monotonically_increasing_id()).where(
        F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def vectors(texts: list[str]) -> Iterator[tuple[range, list[pa.Array]]]:
        yield range(len(texts)), [pa.array([trigrams(t).tobytes() for t in texts], pa.binary())]

    sample = from_texts(drawn, "lang", "row binary", vectors).limit(2 * PER_LANGUAGE * len(sizes)).toPandas()
    rows = np.frombuffer(b"".join(sample["row"]), np.float32).reshape(-1, BUCKETS)
    labels = sample["lang"].to_numpy()
    members: dict[str, list[str]] = {}
    for lang in sorted(set(labels)):
        members.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
    families = {f: linear_svm(rows, np.where(np.isin(labels, langs), 1, -1).astype(np.float32))
                for f, langs in members.items()}
    duels = {}
    for langs in members.values():
        for a, b in combinations(langs, 2):
            of_pair = np.isin(labels, [a, b])
            duels[a, b] = linear_svm(rows[of_pair], np.where(labels[of_pair] == a, 1, -1).astype(np.float32))
    return LanguageModel(families, members, duels)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its text alone; other columns are ignored."""
    def work(texts: list[str | None]) -> Iterator[tuple[range, list[pa.Array]]]:
        found = [shared.value.predict(t) for t in texts]
        yield range(len(texts)), [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    shared = docs.sparkSession.sparkContext.broadcast(model)
    return from_texts(docs, "doc_id", "lang_pred string, score double", work)
