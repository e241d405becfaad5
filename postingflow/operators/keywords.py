"""Keyword tokens of posting titles and industries, and reports over them.

``with_tokens`` segments ``job_name || job_type`` in an Arrow UDF; the dictionary travels once per executor as a file that workers map into
memory, whatever its size. Everything after segmentation (explode, counts,
rankings, pairs, graphs) is JVM-side DataFrame work.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postingflow.functions.segment import DictionaryFile, segment
from postingflow.functions.text import is_word_token, result_line, utc_day
from postingflow.operators.counts import WINDOW_SECONDS
from postingflow.session import fresh_dir, ship_package, write_file

_CJK_ONLY = "^[一-龥]+$"


def ship_dictionary(spark: SparkSession, effective: DataFrame) -> DictionaryFile:
    """Sends the CJK words of an effective lexicon to every executor as one file.

    Only words made of CJK characters can be pieces of a cut; total and least
    frequency come from the whole lexicon. The words are sorted by Spark and
    pass through here in blocks.
    """
    cjk = F.col("word").rlike(_CJK_ONLY)
    stats = effective.agg(
        F.coalesce(F.sum("freq"), F.lit(1)).alias("total"),
        F.coalesce(F.min("freq"), F.lit(1)).alias("least"),
        F.count_if(cjk).alias("count"),
        F.coalesce(F.max(F.when(cjk, F.length("word"))), F.lit(1)).alias("width"),
    ).first()

    def blocks() -> Iterator[bytes]:
        freqs = array("q")
        for rows in batched(effective.where(cjk).select("word", "freq").orderBy("word").toLocalIterator(), 100_000):
            freqs.extend(r["freq"] for r in rows)
            yield DictionaryFile.block([r["word"] for r in rows], stats["width"])
        yield freqs.tobytes()

    path = f"{fresh_dir(spark, 'dictionary')}.words"
    write_file(spark, path, blocks())
    spark.sparkContext.addFile(path)
    return DictionaryFile(path.rsplit("/", 1)[1], stats["count"], stats["width"], stats["total"], stats["least"])


def segmenter(dictionary: DictionaryFile):
    """An Arrow UDF ``text -> array<string>`` that cuts texts by a shipped dictionary."""

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def segment_text(texts: pa.Array) -> pa.Array:
        # Titles repeat heavily: segment each distinct text of the batch once.
        coded = texts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        words = dictionary.words_in(SparkFiles.get(dictionary.name), distinct)
        return pa.array([segment(t, words) for t in distinct], pa.list_(pa.string())).take(coded.indices)

    # Spark filters on the array's size before exploding it; for a deterministic
    # UDF that would run the segmenter twice per row.
    return segment_text.asNondeterministic()


def keyword_text(postings: DataFrame) -> Column:
    return F.concat(F.col("job_name"), F.col("job_type"))


def with_tokens(postings: DataFrame, effective: DataFrame, text: Column | None = None) -> DataFrame:
    """Postings with a ``tokens`` array column (title followed by industry)."""
    spark = postings.sparkSession
    ship_package(spark)
    udf = segmenter(ship_dictionary(spark, effective))
    return postings.withColumn("tokens", udf(text if text is not None else keyword_text(postings)))


def explode_tokens(tokenized: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` and ``token``."""
    return tokenized.select(*keep, F.posexplode("tokens").alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))


def keyword_count(tokens: DataFrame, *keys: str) -> DataFrame:
    """``keys..., token, n``: occurrences per token (and optional keys)."""
    return tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def word_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.filter(is_word_token(F.col("token")))


def top_per_group(counts: DataFrame, group: list[str], k: int, score: str = "n") -> DataFrame:
    """The ``k`` best tokens per group: score descending, then token by code
    point; ``rank`` from 1. Groups hold one row per distinct token, so the
    per-group sort stays small however many occurrences a group has."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_keywords_per_day(tokens: DataFrame, k: int = 20) -> DataFrame:
    counts = keyword_count(word_tokens(tokens).withColumn("day", utc_day(F.col("ts"))), "day")
    return top_per_group(counts, ["day"], k).select("day", "rank", "token", "n")


def window_keyword_count(tokens: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``window_start, token, n, line`` over tumbling windows of ``ts``."""
    return (
        tokens.groupBy(F.window("ts", f"{seconds} seconds").alias("w"), "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "token", "n")
        .withColumn("line", result_line(F.col("token"), F.col("n")))
    )


def window_top_keywords(tokens: DataFrame, k: int = 10, seconds: int = WINDOW_SECONDS) -> DataFrame:
    counts = window_keyword_count(word_tokens(tokens), seconds).drop("line")
    return top_per_group(counts, ["window_start"], k).select("window_start", "rank", "token", "n")


def pair_cooccurrence(tokenized: DataFrame) -> DataFrame:
    """``token_a, token_b, n``: postings whose distinct word tokens hold both.

    Pairs are built per posting from its sorted distinct word set inside the
    JVM (nested ``transform``), then counted with partial aggregation.
    """
    words = F.array_sort(F.array_distinct(F.filter("tokens", lambda t: t.rlike("[A-Za-z0-9一-龥]"))))
    s = tokenized.select(words.alias("_w"))
    # i runs to size - 2 only: sequence(i + 1, size - 1) would count down
    # for the last index.
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("_w") - 2),
            lambda i: F.transform(
                F.sequence(i + 1, F.size("_w") - 1),
                lambda j: F.struct(F.get("_w", i).alias("token_a"), F.get("_w", j).alias("token_b")),
            ),
        )
    )
    exploded = s.filter(F.size("_w") >= 2).select(F.explode(pairs).alias("_p"))
    return exploded.groupBy("_p.token_a", "_p.token_b").agg(F.count(F.lit(1)).alias("n"))


def daily_trend(tokens: DataFrame) -> DataFrame:
    """``day, token, n, prev_n, change`` against the previous calendar day."""
    daily = keyword_count(word_tokens(tokens).withColumn("day", utc_day(F.col("ts"))), "day")
    by_day = Window.partitionBy("token").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("n").over(by_day))
    j = daily.withColumn("prev_n", F.coalesce(before, F.lit(0)).cast("bigint"))
    return j.select("day", "token", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def unknown_tokens(tokens: DataFrame, effective: DataFrame) -> DataFrame:
    """``token, n, postings`` for word tokens missing from the dictionary."""
    known = effective.select(F.col("word").alias("token"))
    counted = word_tokens(tokens).groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("msg_id").alias("postings"))
    return counted.join(known, "token", "left_anti")


def tfidf_by(tokens: DataFrame, key: str = "area", k: int = 10) -> DataFrame:
    """Top ``k`` tokens per ``key`` value by tf-idf, each value's rows taken
    as one document: tf = share of the document's word occurrences,
    idf = ln(documents / documents with the token)."""
    # The count table (one row per key and token) is kept: the document
    # count below and the scores both read it, and it is small.
    counts = keyword_count(word_tokens(tokens), key).persist()
    docs = counts.groupBy(key).agg(F.sum("n").alias("_len"))
    df_ = counts.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = docs.count()
    scored = (
        counts.join(docs, key)
        .join(df_, "token")
        .withColumn("score", (F.col("n") / F.col("_len")) * F.log(F.lit(float(n_docs)) / F.col("_df")))
    )
    return top_per_group(scored, [key], k, "score").select(key, "rank", "token", "score")


def heavy_hitters(tokens: DataFrame, per_mille: int = 1) -> DataFrame:
    """``token, n_est`` for tokens with at least ``per_mille`` thousandths of
    all occurrences.

    Counts are exact (a partial hash aggregate), which is within any error
    bound; the total is one scalar, compared in integers.
    """
    counts = keyword_count(tokens).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") * 1000 >= F.lit(per_mille * total)).select("token", F.col("n").alias("n_est"))


def salary_by_keyword(tokenized: DataFrame, min_postings: int = 1) -> DataFrame:
    """``token, postings, avg_min, avg_max``: accepted salaries of the postings
    whose title holds each word token (a posting counts once per token).

    ``tokenized`` holds normalised postings with title ``tokens``. Tokens of
    fewer than ``min_postings`` postings are left out.
    """
    words = F.array_distinct(F.filter("tokens", lambda t: t.rlike("[A-Za-z0-9一-龥]")))
    rows = tokenized.filter(~F.col("rejected")).select(F.explode(words).alias("token"), "salary_min", "salary_max")
    return (
        rows.groupBy("token")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg("salary_min").alias("avg_min"), F.avg("salary_max").alias("avg_max"))
        .filter(F.col("postings") >= min_postings)
    )


def new_word_candidates(tokenized: DataFrame, effective: DataFrame) -> DataFrame:
    """``left_token, right_token, word, n, lift`` for neighbouring title tokens that join to an unknown word.

    Both tokens are Chinese and lie wholly within ``job_name``. ``lift`` says how
    many times more often the two meet than by chance, among all such neighbours, those that join to a
    known word included. Pairs are counted before anything is joined, so a frequent token costs
    one row per partner.
    """
    def pair(at: Column) -> Column:
        return F.struct(F.get("tokens", at).alias("left_token"), F.get("tokens", at + 1).alias("right_token"))

    # Tokens are cut from the title followed by the industry; those that end within the title come first.
    reach = F.aggregate(
        "tokens", F.struct(F.lit(0).alias("chars"), F.lit(0).alias("inside")),
        lambda seen, token: F.struct(
            (seen["chars"] + F.char_length(token)).alias("chars"),
            (seen["inside"] + (seen["chars"] + F.char_length(token) <= F.char_length("job_name")).cast("int")).alias("inside")))
    inside = tokenized.select("tokens", reach["inside"].alias("inside")).where("inside >= 2")
    pairs = inside.select(F.explode(F.transform(F.sequence(F.lit(0), F.col("inside") - 2), pair)).alias("pair")).select("pair.*")
    counted = pairs.where(F.col("left_token").rlike(_CJK_ONLY) & F.col("right_token").rlike(_CJK_ONLY)).groupBy(
        "left_token", "right_token").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    lefts = counted.groupBy("left_token").agg(F.sum("n").alias("_l"))
    rights = counted.groupBy("right_token").agg(F.sum("n").alias("_r"))
    words = counted.withColumn("word", F.concat("left_token", "right_token")).join(effective.select("word"), "word", "left_anti")
    return words.join(lefts, "left_token").join(rights, "right_token").select(
        "left_token", "right_token", "word", "n", (F.col("n") * F.lit(float(total)) / (F.col("_l") * F.col("_r"))).alias("lift"))
