"""Quality rules whose cutoffs follow each language and source.

Each document gets counts of words, symbols, repeated lines and repeated
five-word windows. Quantile sketches of symbol share and word length are built
per (language, source) and merged to languages and to the whole corpus; the
fences drawn from them replace fixed cutoffs. A group too small to judge by
itself uses its language's fences, and a small language those of the corpus.

Everything is a column expression or a DataFrame operation. A group holding a
third of the corpus costs one partial sketch per task.

Null and empty texts have no words and fail the base rule. Null languages and
sources form groups of their own. Repeated rows are judged row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.tables import bound_once, stored, words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Fenced measures with the least spread assumed for each, so that a group of
#: near-identical values does not reject harmless differences.
MEASURES = {"symbol_share": 0.01, "word_length": 0.5}
SPREADS = 4.0
MIN_GROUP = 200
SKETCH_K = 400


def _repeated_words(tokens: Column) -> Column:
    """Words covered by five-word windows that occur twice or more."""
    spans = F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0))
    windows = F.arrays_zip(*[F.slice(tokens, F.lit(i + 1), spans) for i in range(WINDOW)])
    hashes = F.transform(windows, lambda w: F.xxhash64(w))

    def covered(keys: Column) -> Column:
        ranked = F.sort_array(
            F.arrays_zip(keys.alias("h"), F.sequence(F.lit(0), F.size(keys) - 1).alias("at")))
        neighbours = bound_once(ranked, lambda r: F.arrays_zip(
            r.alias("a"), F.slice(r, F.lit(2), F.size(r)).alias("b")))
        equal = F.filter(neighbours, lambda p: p["a"]["h"] == p["b"]["h"])
        starts = F.sort_array(F.array_distinct(
            F.flatten(F.transform(equal, lambda p: F.array(p["a"]["at"], p["b"]["at"])))))
        steps = bound_once(starts, lambda s: F.arrays_zip(
            s.alias("a"), F.slice(s, F.lit(2), F.size(s)).alias("b")))
        return F.aggregate(
            steps, F.lit(0),
            lambda n, p: n + F.least(F.lit(WINDOW), F.coalesce(p["b"] - p["a"], F.lit(WINDOW))))

    return bound_once(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """Struct of the counts in ``COUNTS``, each a long."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound_once(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        bound_once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _measured(counts: DataFrame) -> DataFrame:
    return counts.withColumns({
        "symbol_share": F.try_divide(F.col("n_symbols").cast("double"), F.col("word_chars")),
        "word_length": F.try_divide(F.col("word_chars").cast("double"), F.col("n_words")),
    })


def group_fences(measured: DataFrame) -> DataFrame:
    """Fences per (lang, source) from merged quantile sketches.

    Columns: lang, source, and for each measure its ``<measure>_low`` and
    ``<measure>_high``. The spread is the larger of a floor and the distance
    between the quartiles nearest to the median, so that junk on one side of a
    group does not widen its fence.
    """
    def merged(sketches: DataFrame, keys: list[str], suffix: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias(f"n{suffix}"),
            *[F.kll_merge_agg_double(m, SKETCH_K).alias(f"{m}{suffix}") for m in MEASURES])

    groups = stored(
        measured.where(~_base_failed()).groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in MEASURES]),
        "group-sketches")
    by_lang = merged(groups, ["lang"], "_lang").withColumnRenamed("lang", "of_lang")
    overall = merged(groups, [], "_all")
    joined = (
        groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(overall), F.lit(True))
    )
    fences = []
    for measure, least in MEASURES.items():
        sketch = (F.when(F.col("n") >= MIN_GROUP, F.col(measure))
                  .when(F.col("n_lang") >= MIN_GROUP, F.col(f"{measure}_lang"))
                  .otherwise(F.col(f"{measure}_all")))
        q1, q2, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        spread = F.greatest(F.least(q3 - q2, q2 - q1), F.lit(least))
        fences += [(q2 - SPREADS * spread).alias(f"{measure}_low"), (q2 + SPREADS * spread).alias(f"{measure}_high")]
    return stored(joined.select("lang", "source", *fences), "fences")


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept`` for every row of ``docs``."""
    counts = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c"))
    counts = stored(counts.select("doc_id", "lang", "source", "c.*"), "text-counts")
    return _verdicts(counts, ["doc_id"])


def _verdicts(counts: DataFrame, carried: list[str]) -> DataFrame:
    measured = _measured(counts)
    fences = group_fences(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return measured.join(
        fences,
        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left",
    ).select(*carried, *COUNTS, _base_failed().alias("base_failed"), (~_base_failed() & inside).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    counts = stored(docs.select(
        F.struct(*docs.columns).alias("row"), "lang", "source",
        text_counts(F.col("text")).alias("c")).select("row", "lang", "source", "c.*"), "text-counts")
    return _verdicts(counts, ["row"]).where("kept").select("row.*")
