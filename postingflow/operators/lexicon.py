"""The segmentation dictionary in force: base words plus custom entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIM_RE = r"(?U)^\s+|\s+$"


def _trimmed(lexicon: DataFrame) -> DataFrame:
    return lexicon.withColumn("word", F.regexp_replace("word", TRIM_RE, "")).filter(F.col("word") != "")


def effective_lexicon(lexicon: DataFrame) -> DataFrame:
    """``word, freq, tag, origin``: one row per trimmed word.

    Custom entries beat base entries; within the winning origin the greatest
    freq wins (null lowest); among entries equal in both, a tagged entry
    beats an untagged one, then the greater tag. A null winning freq falls
    back to the greatest base freq of the word, else 1. One aggregate, no
    window.
    """
    t = _trimmed(lexicon)
    rank = F.struct(
        (F.col("origin") == "custom").alias("_custom"),
        F.col("freq").isNotNull().alias("_has"),
        F.col("freq").alias("freq"),
        F.col("tag").isNotNull().alias("_tagged"),
        F.col("tag").alias("tag"),
        F.col("origin").alias("origin"),
    )
    agg = t.groupBy("word").agg(
        F.max(rank).alias("_w"),
        F.max(F.when(F.col("origin") == "base", F.col("freq"))).alias("_base"),
    )
    return agg.select(
        "word",
        F.coalesce(F.col("_w.freq"), F.col("_base"), F.lit(1)).cast("bigint").alias("freq"),
        F.col("_w.tag").alias("tag"),
        F.col("_w.origin").alias("origin"),
    )


def lexicon_overrides(lexicon: DataFrame) -> DataFrame:
    """``word, base_freq, custom_freq, changed`` for words with both a base and
    a custom entry; custom_freq is the freq the effective lexicon assigns."""
    t = _trimmed(lexicon)
    both = t.groupBy("word").agg(
        F.max(F.when(F.col("origin") == "base", F.col("freq"))).alias("base_freq"),
        F.count_if(F.col("origin") == "base").alias("_nb"),
        F.count_if(F.col("origin") == "custom").alias("_nc"),
    ).filter((F.col("_nb") > 0) & (F.col("_nc") > 0))
    eff = effective_lexicon(lexicon).select("word", F.col("freq").alias("custom_freq"))
    j = both.join(eff, "word")
    changed = F.col("base_freq").isNull() | (F.col("custom_freq") != F.col("base_freq"))
    return j.select("word", "base_freq", "custom_freq", changed.alias("changed"))
