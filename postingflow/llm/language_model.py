"""Scores texts with a log-bilinear neural language model.

Words are counted over all training documents. The model predicts a word's
class from the classes of the two words before it: the ``LEADING`` most
frequent words are a class each, the others fall into classes by their ending,
and the end of a text is its own. Class vectors of the context, weighted by
position, add up to a predicted vector whose products with all class vectors
give the class scores. Within a class, words follow their smoothed counts.

The vectors are trained in numpy with noise-contrastive estimation. Each task
passes over its share of the training texts from common starting values, and
the results are averaged by tokens, for ``PASSES`` rounds, so every training text takes part and
only one model's worth of numbers reaches the driver. For scoring, batched matrix products over all
classes normalise each distinct context once per task.

Counts of the ``FREQUENT`` most frequent words travel to the executors; rarer words, 64-bit
hashes of them, are joined with the table of counts. No word's rows meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.tables import from_texts, stored
from postingflow.session import ship_package

LEADING = 511
ENDINGS = 256
CLASSES = 1 + LEADING + ENDINGS
FREQUENT = 100_000
DIMENSIONS = 16
NOISE = 64
MINIBATCH = 2048
STEP = 0.05
PASSES = 2
#: Stands for the end of a text; no word holds white space.
END = b"\n"
_HELD_WORDS = 200_000


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end of the text."""
    return (text or "").encode().lower().split() + [END]


def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _ending(word: bytes) -> int:
    return 1 + LEADING + (31 * word[-1] + (word[-2] if len(word) > 1 else 0)) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word, hash, ending, n`` over all texts, pre-aggregated in bounded batches."""
    def flush(held: Counter) -> pd.DataFrame:
        names = list(held)
        return pd.DataFrame({"word": names, "hash": np.fromiter(map(_word_hash, names), np.int64, len(names)),
                             "ending": list(map(_ending, names)), "n": list(held.values())})

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for part in parts:
            for text in part["text"]:
                held.update(tokens(text))
                if len(held) > _HELD_WORDS:
                    yield flush(held)
                    held.clear()
        if held:
            yield flush(held)

    ship_package(docs.sparkSession)
    counted = docs.select("text").mapInPandas(batches, "word binary, hash bigint, ending int, n bigint")
    return stored(counted.groupBy("word", "hash", "ending").agg(F.sum("n").alias("n")), "word-counts")


def _frequent(counts: DataFrame) -> DataFrame:
    """The end of text and at most ``FREQUENT`` most frequent words.

    They are cut off at a level of counts, found from the few hundred levels
    there are, so no task and no driver has to rank words.
    """
    level = F.floor(8 * F.log2("n"))
    words, lowest = 0, None
    for at, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        words += n
        if words > FREQUENT:
            break
        lowest = at
    return counts.where((F.col("word") == F.lit(END)) | F.coalesce(level >= F.lit(lowest), F.lit(False)))


class Vocabulary:
    """Frequent words with their classes and counts, and the totals of every class."""

    def __init__(self, counts: DataFrame):
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        frequent = _frequent(counts).toPandas().sort_values(["n", "hash"], ascending=[False, True])
        names = [bytes(w) for w in frequent["word"]]
        self.total, self.distinct = int(total), int(distinct)
        self.place = {w: i for i, w in enumerate(names)}
        self.counts = frequent["n"].to_numpy(np.int64)
        self.classes = frequent["ending"].to_numpy(np.int64)
        leading = [i for i, w in enumerate(names) if w != END][:LEADING]
        self.classes[leading] = np.arange(1, 1 + len(leading))
        if END in self.place:
            self.classes[self.place[END]] = 0
        by_ending = counts.where(F.col("word") != F.lit(END)).groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
        self.class_tokens, self.class_words = np.zeros(CLASSES), np.zeros(CLASSES)
        for ending, n, kinds in by_ending:
            self.class_tokens[ending], self.class_words[ending] = n, kinds
        for i in leading:
            ending = _ending(names[i])
            self.class_tokens[ending] -= self.counts[i]
            self.class_words[ending] -= 1
            self.class_tokens[self.classes[i]] = self.counts[i]
        if END in self.place:
            self.class_tokens[0] = self.counts[self.place[END]]
        self.single = np.arange(CLASSES) <= LEADING
        self.class_log_size = np.log10(self.class_tokens + 0.5 * (self.class_words + 1))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Classes of the tokens, places of the frequent ones (else -1), and the rarer words."""
        seen = tokens(text)
        at = np.fromiter(map(self.place.get, seen, repeat(-1)), np.int64, len(seen))
        rare = np.flatnonzero(at < 0)
        names = [seen[i] for i in rare]
        classes = self.classes[at] if len(self.classes) else np.zeros(len(seen), np.int64)
        classes[rare] = [0 if w == END else _ending(w) for w in names]
        return classes, at, names


class LogBilinear:
    """Class vectors of a log-bilinear model with a context of two."""

    def __init__(self, class_tokens: np.ndarray):
        share = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
        start = np.random.default_rng(7)
        self.noise = share
        self.context = start.normal(0, 0.3, (CLASSES, DIMENSIONS)).astype(np.float32)
        self.weights = np.ones((2, DIMENSIONS), np.float32)
        self.target = start.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32)
        self.bias = np.log(share).astype(np.float32)
        self._normalisers = np.full(CLASSES * CLASSES, np.nan, np.float32)

    def numbers(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.weights.ravel(), self.target.ravel(), self.bias])

    def load(self, numbers: np.ndarray) -> None:
        sizes = np.cumsum([self.context.size, self.weights.size, self.target.size])
        context, weights, target, bias = np.split(numbers.astype(np.float32), sizes)
        self.context, self.weights = context.reshape(-1, DIMENSIONS), weights.reshape(2, DIMENSIONS)
        self.target, self.bias = target.reshape(-1, DIMENSIONS), bias

    def _predicted(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.context[before] * self.weights[0] + self.context[last] * self.weights[1]

    def train(self, streams: Iterator[np.ndarray]) -> int:
        """One pass of noise-contrastive estimation; returns the tokens seen."""
        random = np.random.default_rng(11)
        edges = np.cumsum(self.noise)
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        past = {k: np.full(v.shape, 1e-7, np.float32) for k, v in vars(self).items() if k in ("context", "weights", "target", "bias")}
        seen = 0

        def move(name: str, gradient: np.ndarray) -> None:
            past[name] += gradient * gradient
            getattr(self, name)[...] -= STEP * gradient / np.sqrt(past[name])

        def gathered(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
            cells = rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
            sums = np.bincount(cells.ravel(), values.ravel(), CLASSES * DIMENSIONS)
            return sums.reshape(CLASSES, DIMENSIONS).astype(np.float32)

        def sigmoid(x: np.ndarray) -> np.ndarray:
            half = np.tanh(x * np.float32(0.5))
            half += 1
            half *= np.float32(0.5)
            return half

        for before, last, word in _minibatches(streams):
            drawn = np.minimum(np.searchsorted(edges, random.random(NOISE)), CLASSES - 1)
            contexts = self.context[before], self.context[last]
            predicted = contexts[0] * self.weights[0] + contexts[1] * self.weights[1]
            own, others = self.target[word], self.target[drawn]
            true = sigmoid(np.einsum("ij,ij->i", predicted, own) + (self.bias - log_noise)[word]) - 1
            false = sigmoid(predicted @ others.T + (self.bias - log_noise)[drawn])
            scale = np.float32(1 / len(word))
            back = (true[:, None] * own + false @ others) * scale
            of_target = gathered(word, true[:, None] * predicted * scale) + gathered(drawn, false.T @ predicted * scale)
            of_bias = np.bincount(word, true * scale, CLASSES) + np.bincount(drawn, false.sum(0) * scale, CLASSES)
            of_weights = np.stack([np.einsum("ij,ij->j", back, c) for c in contexts])
            of_context = gathered(before, back * self.weights[0]) + gathered(last, back * self.weights[1])
            for name, gradient in (("target", of_target), ("bias", of_bias.astype(np.float32)),
                                   ("weights", of_weights), ("context", of_context)):
                move(name, gradient)
            seen += len(word)
        return seen

    def log10_chances(self, classes: np.ndarray) -> np.ndarray:
        """log10 probability of each class of a text given the two before it."""
        before, last = _contexts(classes)
        pair = before * CLASSES + last
        new = np.unique(pair[np.isnan(self._normalisers[pair])])
        for at in range(0, len(new), MINIBATCH):
            some = new[at:at + MINIBATCH]
            scores = self._predicted(some // CLASSES, some % CLASSES) @ self.target.T + self.bias
            top = scores.max(axis=1)
            self._normalisers[some] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        scores = (self._predicted(before, last) * self.target[classes]).sum(1) + self.bias[classes]
        return (scores - self._normalisers[pair]) / np.log(10)


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one before each token; a text starts after two ends."""
    padded = np.concatenate([np.zeros(2, classes.dtype), classes])
    return padded[:-2], padded[1:-1]


def _minibatches(streams: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    held, size = [], 0
    for classes in streams:
        held.append(np.stack([*_contexts(classes), classes]))
        size += len(classes)
        if size >= MINIBATCH:
            whole = np.concatenate(held, axis=1)
            for at in range(0, size - MINIBATCH + 1, MINIBATCH):
                yield tuple(whole[:, at:at + MINIBATCH])
            held = [whole[:, size - size % MINIBATCH:]]
            size %= MINIBATCH
    if size:
        yield tuple(np.concatenate(held, axis=1))


def fit_model(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Trains on every text of ``docs``; without texts the starting values remain."""
    spark = docs.sparkSession
    model = LogBilinear(vocabulary.class_tokens)
    for _ in range(PASSES):
        start = spark.sparkContext.broadcast((vocabulary, model))

        def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, shared = start.value
            own = LogBilinear(known.class_tokens)
            own.load(shared.numbers())
            seen = own.train(known.encode(t)[0] for part in parts for t in part["text"])
            numbers = own.numbers().astype(float) * seen
            yield pd.DataFrame({"at": np.arange(len(numbers)), "value": numbers, "seen": seen})

        sums = docs.select("text").mapInPandas(batches, "at int, value double, seen bigint").groupBy("at").agg(
            F.sum("value").alias("value"), F.sum("seen").alias("seen")).orderBy("at").toPandas()
        if len(sums) and sums["seen"][0]:
            model.load((sums["value"] / sums["seen"]).to_numpy())
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, learning from ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is that of smoothed word counts alone. Null and empty
    texts consist of their end. Without training texts every word is unknown.
    Repeated rows are scored one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    counts = count_words(training)
    vocabulary = Vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, fit_model(training, vocabulary)))
    log_size = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))

    def work(texts: list[str | None]) -> Iterator[tuple[range, list[pa.Array]]]:
        known, model = shared.value
        log_count = np.log10(known.counts + 0.5)
        rows = []
        for text in texts:
            classes, at, rare = known.encode(text)
            frequent = log_count[at[at >= 0]].sum()
            within = ~known.single[classes]
            score = model.log10_chances(classes).sum() - known.class_log_size[classes[within]].sum()
            score += log_count[at[within & (at >= 0)]].sum()
            words = [w for w in rare if w != END]
            unseen_end = (len(rare) - len(words)) * np.log10(0.5)
            rows.append((len(classes), len(classes) - len(rare), frequent + unseen_end - len(classes) * log_size, score,
                         list(map(_word_hash, words))))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
        yield range(len(texts)), [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [
            pa.array([], kind) for kind in kinds]

    named = docs.select(F.struct(F.monotonically_increasing_id().alias("row_id"), "doc_id").alias("named"), "text")
    partial = stored(from_texts(
        named, "named", "n_tokens bigint, n_frequent bigint, base double, model double, rare array<bigint>", work).select(
        "named.*", "n_tokens", "n_frequent", "base", "model", "rare"), "partial-scores")
    found = (
        partial.select("row_id", F.explode("rare").alias("hash"))
        .join(counts.select("hash", "n"), "hash", "left")
        .groupBy("row_id").agg(F.count("n").alias("n_found"),
                               F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.join(found, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("model") + logs).alias("score"))
