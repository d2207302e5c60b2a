"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees grown on random parts of a labelled sample give candidate rules, one for each path
from the root.  A logistic model with an absolute-value penalty weighs them and sets most to zero.
The rest compile into one Spark column expression over the counts of a text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardex.llm.quality_rules import Rule, _meets, condition, sample_statistics
from shardex.llm.statistics import text_statistics
from shardex.llm.texts import held_out, log_odds

PER_CLASS = 4000
TREES = 40
DEPTH = 3
PENALTY = 0.003


def _paths(x: dict[str, np.ndarray], y: np.ndarray, names: list[str], depth: int, path: Rule) -> list[Rule]:
    """Grow a tree by squared error and return the path to every node below the root."""
    if not depth or len(y) < 20 or y.min() == y.max():
        return []
    best, choice = 0.0, None
    for name in names:
        order = np.argsort(x[name], kind="stable")
        v, s = x[name][order], np.cumsum(y[order])
        cut = np.nonzero(v[1:] != v[:-1])[0]
        cut = cut[(cut >= 4) & (cut < len(y) - 5)]
        if not len(cut):
            continue
        n = cut + 1
        gain = s[cut] ** 2 / n + (s[-1] - s[cut]) ** 2 / (len(y) - n) - s[-1] ** 2 / len(y)
        i = int(gain.argmax())
        if gain[i] > best + 1e-9:
            best, choice = gain[i], (name, float((v[cut[i]] + v[cut[i] + 1]) / 2))
    if not choice:
        return []
    found: list[Rule] = []
    for side in ("<=", ">"):
        own = [*path, (choice[0], side, choice[1])]
        hit = _meets(x, own[-1:])
        found += [own, *_paths({k: v[hit] for k, v in x.items()}, y[hit], names, depth - 1, own)]
    return found


def candidate_rules(x: dict[str, np.ndarray], y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> list[Rule]:
    rng, names, seen = np.random.default_rng(0), sorted(x), {}
    for _ in range(trees):
        rows = rng.permutation(len(y))[: max(20, len(y) // 2)]
        own = sorted(rng.choice(names, max(2, len(names) // 2), replace=False).tolist())
        for rule in _paths({k: v[rows] for k, v in x.items()}, y[rows].astype(float), own, depth, []):
            seen.setdefault(_meets(x, rule).tobytes(), rule)  # rules that cover the same rows are one
    return list(seen.values())


def lasso_logistic(a: np.ndarray, y: np.ndarray, penalty: float, turns: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient; the intercept has no penalty."""
    a = np.c_[a, np.ones(len(y))]
    step = 4 * len(y) / np.linalg.norm(a, 2) ** 2
    w = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(turns):
        new = ahead - step * (a.T @ (1 / (1 + np.exp(-(a @ ahead))) - y)) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return w[:-1], float(w[-1])


def score_column(rules: list[Rule], weights: np.ndarray, intercept: float) -> Column:
    """The model as a probability over the counts of a text."""
    total = F.lit(intercept)
    for rule, weight in zip(rules, weights.tolist(), strict=True):
        if weight:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, doc_id: str = "doc_id", text: str = "text", per_class: int = PER_CLASS
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``, one row per row.

    The model learns from at most ``per_class`` labelled documents of each class, never from held-out
    ones, and from the share of each class among all other labels.  If one class is missing, or
    nothing in the counts tells the classes apart, every text gets that share.  Null and empty texts are scored by their counts of 0.
    """
    odds = log_odds(labels, "quality", doc_id)
    x, y = sample_statistics(docs, labels, "quality", per_class, doc_id, text)
    score = 1 / (1 + F.exp(F.lit(-odds)))
    if len(set(y.tolist())) == 2 and (rules := candidate_rules(x, y)):
        weights, intercept = lasso_logistic(np.stack([_meets(x, r) for r in rules], 1).astype(float), y, PENALTY)
        sampled = np.log(y.mean() / (1 - y.mean()))
        score = score_column(rules, weights, intercept + float(odds - sampled))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return text_statistics(rows, ["doc_id"]).select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
