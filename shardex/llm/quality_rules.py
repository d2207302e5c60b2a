"""Quality rules learned as a decision list.

Sequential covering grows one conjunction of thresholds at a time on two thirds of the labelled
statistics, adding the condition that gains most, and prunes it on the rest.  A rule that still
separates poor documents well joins the list, what it covers is set aside, and the next one is
grown.  Each sampled document counts for all labelled ones that it stands for, so a rule is judged
by what it rejects in the whole table.  The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardex.llm.statistics import ratios, text_statistics
from shardex.llm.texts import class_counts, labelled_sample

Rule = list[tuple[str, str, float]]
PER_CLASS = 4000
LEAST_PRECISION = 0.9
LEAST_COVER = 5


def _meets(x: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    hit = np.ones(len(next(iter(x.values()))), bool)
    for name, side, value in rule:
        hit &= x[name] > value if side == ">" else x[name] <= value
    return hit


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, weight: np.ndarray) -> Rule:
    """Add the threshold with the highest information gain until no good document is covered."""
    rule: Rule = []
    hit = np.ones(len(bad), bool)
    while len(rule) < 4 and (~bad[hit]).any() and bad[hit].any():
        base, best, choice = np.log2(np.average(bad[hit], weights=weight[hit])), 0.0, None
        for name, values in x.items():
            order = np.argsort(values[hit], kind="stable")
            v, w = values[hit][order], weight[hit][order]
            total, poor = np.cumsum(w), np.cumsum(w * bad[hit][order])
            cut = np.nonzero(v[1:] != v[:-1])[0]
            if not len(cut):
                continue
            for side, p, n in (("<=", poor[cut], total[cut]), (">", poor[-1] - poor[cut], total[-1] - total[cut])):
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - base)
                i = int(gain.argmax())
                if gain[i] > best + 1e-9:
                    best, choice = gain[i], (name, side, float((v[cut[i]] + v[cut[i] + 1]) / 2))
        if not choice:
            break
        rule.append(choice)
        hit &= _meets(x, [choice])
    return rule


def _prune(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray, weight: np.ndarray) -> Rule:
    """Keep the leading conditions that separate best on rows the rule has not seen."""

    def worth(r: Rule) -> float:
        hit = _meets(x, r)
        return np.average(np.where(bad[hit], 1.0, -1.0), weights=weight[hit]) if hit.any() else 0.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = LEAST_PRECISION, weight: np.ndarray | None = None) -> list[Rule]:
    """Ordered rules that pick out poor documents; empty when nothing separates them.

    ``weight`` is the number of documents that each row stands for, 1 if not given.
    """
    weight = np.ones(len(bad)) if weight is None else weight
    third = np.arange(len(bad)) % 3 == 0
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < 20 and bad[left & ~third].any():
        rule = _grow({k: v[left & ~third] for k, v in x.items()}, bad[left & ~third], weight[left & ~third])
        if rule and (left & third).any():
            rule = _prune(rule, {k: v[left & third] for k, v in x.items()}, bad[left & third], weight[left & third])
        hit = _meets(x, rule) & left if rule else np.zeros(len(bad), bool)
        if hit.sum() < LEAST_COVER or np.average(bad[hit], weights=weight[hit]) < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def condition(rule: Rule) -> Column:
    """A rule as a Spark condition over the counts of a text."""
    measures, hit = ratios(), F.lit(True)
    for name, side, value in rule:
        hit = hit & (measures[name] > value if side == ">" else measures[name] <= value)
    return hit


def sample_statistics(docs: DataFrame, labels: DataFrame, label: str, per_class: int, doc_id: str, text: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Measures and labels of a bounded labelled sample, in a fixed order."""
    few = labelled_sample(docs, labels, label, doc_id, text, per_class)
    rows = text_statistics(few, ["_id", "label"]).select("_id", "label", *(c.alias(k) for k, c in ratios().items())).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True).sample(frac=1, random_state=0)
    return {k: rows[k].to_numpy(float) for k in ratios()}, rows["label"].to_numpy(int)


def judge_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", per_class: int = PER_CLASS, whole_rows: bool = False
) -> DataFrame:
    """``doc_id``, all counts, ``base_failed``, ``rule`` and ``kept``, one row per row.

    With ``whole_rows``, ``row`` also holds all columns of the document.

    ``base_failed`` marks texts under 50 words and those where over half the words stand in repeated
    runs of three.  ``rule`` is the number of the first learned rule that rejects the text, from 1,
    or null.  Learning takes at most ``per_class`` labelled documents of each class; without labels
    there are no learned rules and the fixed ones decide alone.
    """
    x, y = sample_statistics(docs, labels, "quality", per_class, doc_id, text)
    stands_for = np.array([max(1.0, n / per_class) for n in class_counts(labels, "quality", doc_id)])
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(learn_rules(x, y == 0, weight=stands_for[y]), 1))):
        verdict = F.when(condition(rule), F.lit(i)).otherwise(verdict)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct(*docs.columns if whole_rows else [doc_id]).alias("row"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_statistics(rows, ["doc_id", *["row"] * whole_rows]).withColumn("base_failed", failed).withColumn("rule", verdict)
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
