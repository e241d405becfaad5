"""Quality classifier: a sparse ensemble of rules over text statistics.

A small random forest is grown on labelled documents. Every path from a root
becomes a rule, a conjunction of comparisons. Logistic regression with a lasso
penalty keeps the few rules that matter and weighs them. The kept rules are
compiled into one column expression, so scoring is an ordinary projection.

The fit reads at most ``MAX_LABELLED`` labelled documents, chosen by the hash
of their id. Scores depend on nothing but the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.tables import bound_once, stored, words

MAX_LABELLED = 20_000
TREES = 20
TREE_DEPTH = 3
LASSO = 0.002
STATISTICS = ["n_words", "word_length", "distinct_share", "symbol_share", "upper_share", "mark_share"]
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)$")

#: A conjunction of (statistic, is it above, threshold).
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> Column:
    """Struct of ``STATISTICS``, all doubles; zeros for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    return bound_once(words(text), lambda w: F.struct(
        F.size(w).cast("double").alias("n_words"),
        (F.length(F.array_join(w, "")) / F.greatest(F.size(w), F.lit(1))).alias("word_length"),
        (F.size(F.array_distinct(w)) / F.greatest(F.size(w), F.lit(1))).alias("distinct_share"),
        share(r"[#*$%&|<>]").alias("symbol_share"),
        share(r"\p{Lu}").alias("upper_share"),
        share("[!?]").alias("mark_share"),
    ))


def tree_paths(description: str) -> set[Rule]:
    """The path to every node below the root of each tree in a forest's description."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := _CONDITION.match(line):
            indent = len(found[1])
            path = [step for step in path if step[0] < indent]
            path.append((indent, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted(step for _, step in path)))
        elif line.lstrip().startswith("Tree"):
            path = []
    return rules


def _holds(rule: Rule, stats: Column) -> Column:
    holds = F.lit(True)
    for name, above, threshold in rule:
        holds &= (stats[name] > threshold) if above else (stats[name] <= threshold)
    return holds


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, text: Column) -> Column:
        def logistic(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total += F.when(_holds(rule, stats), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return bound_once(text_statistics(text), logistic)


def fit_rules(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fits an ensemble to ``labels`` (``doc_id, label``) of ``docs``.

    Null ids and labels are left out; repeated rows count as often as they
    occur. Without both labels the score is the share of label 1, or one half without any.
    """
    labels = labels.where("doc_id is not null and label is not null")
    share = 0.9 * MAX_LABELLED / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).limit(MAX_LABELLED)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("label").cast("double").alias("label"), text_statistics(F.col("text")).alias("stats")), "labelled")
    total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, total):
        share = min(max(positive / total if total else 0.5, 1e-6), 1 - 1e-6)
        return RuleEnsemble([], log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=7).fit(
        rows.select("label", array_to_vector(F.array(*[F.col(f"stats.{s}") for s in STATISTICS])).alias("features")))
    rules = sorted(tree_paths(forest.toDebugString))
    held = rows.select("label", array_to_vector(F.array(
        *[_holds(r, F.col("stats")).cast("double") for r in rules])).alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(held)
    held.unpersist()
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6]
    return RuleEnsemble(kept, float(lasso.intercept))
