"""TextRank: weighted PageRank over the co-occurrence graph of title tokens.

Nodes are distinct kept tokens (two or more characters, holding a letter,
digit or CJK character). Tokens at most ``span`` positions apart in a
posting's kept sequence add 1 to their undirected edge. Scores solve
s(v) = (1 - d) + d * sum_u w(u, v) / W(u) * s(u) by power iteration: each
step is a join of the edge table with the score table and a sum per target
node. Lineage is cut with reliable checkpoints every few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.text import WORD_CHAR_RE

DAMPING = 0.85
SPAN = 4


def kept_tokens(tokens: str = "tokens") -> F.Column:
    return F.filter(tokens, lambda t: (F.length(t) >= 2) & t.rlike(WORD_CHAR_RE))


def cooccurrence_graph(seq: DataFrame, span: int = SPAN) -> DataFrame:
    """``a, b, w``: undirected edge weights (a < b by code point) from kept
    token sequences (column ``_k``), and each token with itself at weight 0."""
    # Each token beside the one ``d`` positions later; the last ``d`` have none.
    pairs = F.concat(*[
        F.arrays_zip("_k", F.slice("_k", d + 1, F.size("_k"))).cast("array<struct<x: string, y: string>>")
        for d in range(span + 1)
    ])
    p = seq.select(F.explode(pairs).alias("_p")).filter(F.col("_p.y").isNotNull())
    und = p.select(F.least("_p.x", "_p.y").alias("a"), F.greatest("_p.x", "_p.y").alias("b"))
    met = F.when(F.col("a") == F.col("b"), 0).otherwise(F.count(F.lit(1)))
    return und.groupBy("a", "b").agg(met.cast("double").alias("w"))


def textrank(tokenized: DataFrame, top: int = 50, tol: float = 1e-8, max_iter: int = 300,
             checkpoint_every: int = 10) -> DataFrame:
    """``rank, token, score``: the ``top`` tokens, scores divided by the greatest.

    The graph is built in one pass over the postings and checkpointed, so that
    nothing after it reads or stores a row per posting. Iteration runs over
    nodes with edges (each has an in-edge, the graph being undirected);
    isolated nodes keep 1 - d. It starts from
    weighted degree scaled to mean 1, the fixed point without damping, and
    stops once a step moves no score by more than ``tol`` times the greatest
    score; the remaining error is then below tol * d / (1 - d), far inside a
    1e-6 tolerance on normalised scores.
    """
    graph = cooccurrence_graph(tokenized.select(kept_tokens().alias("_k"))).checkpoint()
    nodes = graph.filter(F.col("a") == F.col("b")).select(F.col("a").alias("token"))
    edges = graph.filter(F.col("a") != F.col("b"))
    directed = edges.select(F.col("a").alias("u"), F.col("b").alias("v"), "w").unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"), "w")
    )
    out_w = directed.groupBy("u").agg(F.sum("w").alias("_W")).checkpoint()
    trans = directed.join(out_w, "u").select("u", "v", (F.col("w") / F.col("_W")).alias("p")).checkpoint()
    mean_w = out_w.agg(F.avg("_W")).first()[0] or 1.0
    scores = out_w.select(F.col("u").alias("token"), (F.col("_W") / F.lit(mean_w)).alias("s")).checkpoint()
    for step in range(1, max_iter + 1):
        contrib = trans.join(scores.withColumnRenamed("token", "u"), "u").groupBy("v").agg(
            F.sum(F.col("p") * F.col("s")).alias("_in")
        )
        new = contrib.select(
            F.col("v").alias("token"), (F.lit(1 - DAMPING) + F.lit(DAMPING) * F.col("_in")).alias("s")
        )
        if step % checkpoint_every == 0 or step == max_iter:
            new = new.checkpoint()
            delta = new.join(scores.withColumnRenamed("s", "_old"), "token").agg(
                F.max(F.abs(F.col("s") - F.col("_old"))), F.max("s")
            ).first()
            scores = new
            if delta[0] is not None and delta[0] <= tol * max(delta[1] or 1.0, 1.0):
                break
        else:
            scores = new
    isolated = nodes.join(scores.select("token"), "token", "left_anti").select("token", F.lit(1 - DAMPING).alias("s"))
    scores = scores.unionByName(isolated)
    top_score = scores.agg(F.max("s")).first()[0] or 1.0
    w = Window.orderBy(F.col("score").desc(), F.col("token").asc())
    best = scores.select("token", (F.col("s") / F.lit(top_score)).alias("score")).orderBy(
        F.col("score").desc(), F.col("token").asc()
    ).limit(top)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "token", "score")
