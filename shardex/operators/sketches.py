"""Approximate term statistics for very large corpora.

Document frequencies come from mergeable HLL sketches (Spark's ``hll_sketch_agg``), built per
(field, term) with map-side partial aggregation, so no (field, term, document) shuffle is
needed.  In its sparse (list) mode the sketch counts small sets exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardex.functions.ranking import top_k

KEY = "id"
# 2^14 buckets: relative standard error about 0.8%, so a 5% bound holds far beyond 95% of terms.
LG_CONFIG_K = 14


def approx_term_doc_freq(tokens: DataFrame, key: str = KEY, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per (field, term): ``df_est``, an estimate of the distinct documents holding the term."""
    return tokens.groupBy("field", "term").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_config_k)).cast("bigint").alias("df_est")
    )


def approx_top_terms(tokens: DataFrame, k: int = 100, key: str = KEY, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """The ``k`` most widespread terms per field by estimated document frequency."""
    est = approx_term_doc_freq(tokens, key, lg_config_k)
    return top_k(est, ["field"], [F.desc("df_est"), F.asc("term")], k).select("field", "term", "df_est")
