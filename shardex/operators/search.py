"""Retrieval: whole tables of requests joined against an index.

Requests are analysed like the corpus (standard tokens, lower case).  Per-term statistics for
the query terms are a small table joined to the postings as a size-checked broadcast.  Scores
are summed per request within blocks of documents, each of which gives only its own top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.functions.intervals import bucket_of, buckets_between, range_cuts
from shardex.functions.ranking import broadcast_if_small, global_rank, is_small, spread, top_k
from shardex.functions.scalars import lower_simple
from shardex.operators.analysis import path_prefixes, std_array, ws_array
from shardex.operators.blocks import MUST, MUST_NOT, SHOULD, answer_in_blocks, best_by_sum, clauses_met, docs_by_words_held, phrase_starts
from shardex.operators.index_build import KEY, SearchIndex, term_stats
from shardex.session import ensure_checkpoint_dir

K1 = 1.2
B = 0.75
DEFAULT_K = 10
ANCHOR = 3  # characters of a wildcard pattern that its terms are looked up by


def query_terms(requests: DataFrame, text_col: str = "text", field_col: str | None = "field") -> DataFrame:
    """Request text analysed like the corpus: ``query_id, field, term, qpos``."""
    field = [F.col(field_col).alias("field")] if field_col else []
    return requests.select(
        "query_id", *field, F.posexplode(std_array(text_col)).alias("qpos", "term")
    ).withColumn("term", lower_simple("term"))


def bm25_term_score(tf: Column, df: Column, n_docs: Column, dl: Column, avgdl: Column) -> Column:
    """BM25 (Robertson and Zaragoza, 2009) with idf = ln(1 + (N - df + 0.5) / (df + 0.5))."""
    idf = F.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))
    return idf * tf * (K1 + 1.0) / (tf + K1 * (1.0 - B + B * dl / avgdl))


def _scored_postings(index: SearchIndex, wanted: DataFrame) -> DataFrame:
    """Per (field, term, document) of the wanted terms the BM25 term score, which no request changes."""
    ensure_checkpoint_dir(wanted.sparkSession)
    pairs = wanted.select("field", "term").distinct()
    # With one row of lengths for each document, this join needs no other shuffle than the documents' own by key.
    lengths = index.lengths.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("field", "dl"))).alias("_lengths"))
    postings = index.postings_for(pairs).select("field", "term", KEY, "tf").join(lengths, KEY)
    postings = postings.select("field", "term", KEY, "tf", F.col("_lengths")[F.col("field")].alias("dl")).checkpoint()
    terms = index.terms_for(pairs) if index.tokens is None else term_stats(postings)
    stats = terms.select("field", "term", "df").join(F.broadcast(index.totals), "field")
    # There are no more dictionary rows than wanted terms, which come from the request table alone.
    matched = postings.join(F.broadcast(stats) if is_small(pairs) else stats, ["field", "term"])
    return matched.select(
        "field", "term", KEY, bm25_term_score(F.col("tf"), F.col("df"), F.col("n_docs"), F.col("dl"), F.col("avgdl")).alias("score")
    )


def _word(*parts: str) -> Column:
    """One name for a field's term; terms hold no line feed."""
    return F.concat_ws("\n", *parts).alias("word")


def _ranked(postings: DataFrame, words: DataFrame, requests: DataFrame, default_k: int, min_match: int = 1) -> DataFrame:
    """The ``k`` best documents of each request by the sum of ``value`` over its words, repeats counted.

    Each task gives the best ``k`` of its own documents, so only these are shuffled.
    """
    k = F.coalesce(F.col("k"), F.lit(default_k))
    pages = requests.select("query_id", k.alias("setting"))
    wanted = words.groupBy("query_id", "word").agg(F.count(F.lit(1)).alias("weight")).join(broadcast_if_small(pages), "query_id")
    best = answer_in_blocks(postings.checkpoint(), wanted, best_by_sum(min_match), best_only=True).withColumnRenamed("value", "score")
    ranked = top_k(best, ["query_id"], [F.desc("score"), F.asc(KEY)], max_k(requests, default_k))
    ranked = ranked.join(broadcast_if_small(pages), "query_id").filter(F.col("rank") <= F.col("setting"))
    return ranked.select("query_id", F.col("rank").cast("int"), KEY, "score")


def max_k(requests: DataFrame, default_k: int) -> int:
    """The largest page size the requests ask for (read from the request table only)."""
    row = requests.agg(F.max(F.coalesce(F.col("k"), F.lit(default_k))).alias("k")).first()
    return max(int(row["k"]), 0) if row and row["k"] is not None else default_k


def rank_bm25(
    index: SearchIndex, requests: DataFrame, default_k: int = DEFAULT_K, allowed: DataFrame | None = None,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Top-k documents per request by BM25 in the request's field.

    ``allowed`` (a frame of ids) restricts the hits without changing N, df or avgdl.
    ``terms`` (``query_id, field, term``) gives query terms already analysed by the field's
    chain; by default the request text is split into standard, lower-cased words.
    """
    qterms = query_terms(requests) if terms is None else terms.select("query_id", "field", "term")
    postings = _scored_postings(index, qterms)
    if allowed is not None:
        postings = postings.join(allowed.select(KEY).distinct(), KEY, "left_semi")
    postings = postings.select(_word("field", "term"), KEY, F.col("score").alias("value"))
    return _ranked(postings, qterms.select("query_id", _word("field", "term")), requests, default_k)


def rank_multi_field(
    index: SearchIndex, requests: DataFrame, boosts: dict[str, float], tie: float = 0.0, default_k: int = DEFAULT_K, min_match: int = 1
) -> DataFrame:
    """Each query term takes its best boosted field score plus ``tie`` times the others.

    A document must hold at least ``min_match`` distinct words of the request, in any of the fields; a
    request of fewer words needs all of them.
    """
    words = query_terms(requests, field_col=None).select("query_id", "term")
    by_field = F.create_map(*[x for f, b in boosts.items() for x in (F.lit(f), F.lit(float(b)))])
    wanted = words.select("term").distinct().select("term", F.explode(F.map_keys(by_field)).alias("field"))
    boosted = _scored_postings(index, wanted).withColumn("s", by_field[F.col("field")] * F.col("score"))
    best, total = F.max("s"), F.sum("s")
    postings = boosted.groupBy("term", KEY).agg((best + F.lit(tie) * (total - best)).alias("value")).withColumnRenamed("term", "word")
    return _ranked(postings, words.withColumnRenamed("term", "word"), requests, default_k, min_match)


def count_by_min_match(index: SearchIndex, requests: DataFrame, fields: list[str]) -> DataFrame:
    """How many documents each request finds (``n_found``) if they must hold at least ``min_match`` of its words.

    One row for each ``min_match`` from 1 to the request's number of distinct words.  A document holds a
    word if any of the fields does.
    """
    words = query_terms(requests, field_col=None).select("query_id", "term").distinct()
    wanted = words.select("query_id", "term", F.explode(F.array(*map(F.lit, fields))).alias("field"))
    holders = index.postings_for(wanted).filter(F.col("field").isin(fields)).select(F.col("term").alias("word"), KEY).distinct()
    ensure_checkpoint_dir(words.sparkSession)
    holders = holders.withColumn("value", F.lit(1.0)).checkpoint()
    asked = words.select("query_id", F.col("term").alias("word"), F.lit(1).alias("weight"), F.lit(0).alias("setting"))
    held = answer_in_blocks(holders, asked, docs_by_words_held, per_document=False)
    # Documents are counted by how many words they hold first, so only these few counts are repeated.
    found = held.select("query_id", F.explode(F.sequence(F.lit(1), F.col("number").cast("int"))).alias("min_match"), F.col("value").cast("bigint").alias("docs"))
    found = found.groupBy("query_id", "min_match").agg(F.sum("docs").alias("n_found"))
    asked = words.groupBy("query_id").agg(F.count("*").cast("int").alias("n"))
    asked = asked.select("query_id", F.explode(F.sequence(F.lit(1), "n")).alias("min_match"))
    return asked.join(found, ["query_id", "min_match"], "left").select("query_id", "min_match", F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"))


def match_terms(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Boolean search with must, should and must-not word lists (each word lower-cased).

    A document needs every must word; with ``AND`` every should word too; with ``OR`` and no
    must word at least one should word; and no must-not word.
    """
    def words(c: str) -> Column:
        return F.array_distinct(F.transform(F.coalesce(F.array_compact(c), F.array().cast("array<string>")), lambda w: lower_simple(w)))

    req = requests.select(
        "query_id", "field", words("must").alias("must"), words("should").alias("should"), words("must_not").alias("must_not")
    )
    clauses = req.select(
        "query_id", "field",
        F.explode(F.concat(
            F.transform("must", lambda w: F.struct(F.lit("must").alias("clause"), w.alias("term"))),
            F.transform("should", lambda w: F.struct(F.lit("should").alias("clause"), w.alias("term"))),
            F.transform("must_not", lambda w: F.struct(F.lit("must_not").alias("clause"), w.alias("term"))),
        )).alias("c"),
    ).select("query_id", "field", "c.clause", "c.term")
    ensure_checkpoint_dir(clauses.sparkSession)
    held = index.postings_for(clauses).select(_word("field", "term"), KEY)
    return match_clauses(held, clauses.select("query_id", "clause", _word("field", "term")), requests)


def match_clauses(held: DataFrame, wanted: DataFrame, requests: DataFrame) -> DataFrame:
    """``query_id, id`` of documents that meet their request's clauses.

    ``wanted`` has one row ``query_id, clause, word`` per request word; ``held`` has ``word, id`` once for each
    document that holds the word.
    """
    every = (F.upper(F.coalesce("op", F.lit("OR"))) == "AND").cast("int").alias("setting")
    clause = F.when(F.col("clause") == "must", MUST).when(F.col("clause") == "should", SHOULD).otherwise(MUST_NOT)
    wanted = wanted.withColumn("weight", clause).join(broadcast_if_small(requests.select("query_id", every)), "query_id")
    return answer_in_blocks(held.withColumn("value", F.lit(0.0)).checkpoint(), wanted, clauses_met).select("query_id", KEY)


def match_phrase(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Documents with every query word at the query's relative positions; ``n_matches`` start points."""
    qt = query_terms(requests)
    ensure_checkpoint_dir(qt.sparkSession)
    places = index.postings_for(qt).select(_word("field", "term"), KEY, F.explode("positions").alias("value")).distinct().checkpoint()
    wanted = qt.select("query_id", _word("field", "term"), F.col("qpos").alias("weight"), F.lit(0).alias("setting"))
    return answer_in_blocks(places, wanted, phrase_starts).select("query_id", KEY, F.col("value").cast("bigint").alias("n_matches"))


def get_by_key(corpus: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    """Stored fields of the requested keys, compared exactly; one row per request that finds one."""
    req = requests.select("query_id", F.col("text").alias(KEY)).filter(F.col(KEY).isNotNull())
    return req.join(corpus.select(KEY, *columns), KEY).select("query_id", KEY, *columns)


def facet_counts(docs: DataFrame, fields: list[str], array_fields: set[str], hits: DataFrame | None = None, mincount: int = 1) -> DataFrame:
    """Documents per value of each facet field (once per document), ranked by count then value.

    The rank runs over every value with no group held in one task (see ``global_rank``).
    """
    base = docs if hits is None else docs.join(hits.select(KEY).distinct(), KEY, "left_semi")
    parts = []
    for f in fields:
        c = F.col(f"`{f}`")
        vals = F.array_distinct(F.array_compact(c)) if f in array_fields else F.when(c.isNotNull(), F.array(c))
        parts.append(F.transform(F.coalesce(vals, F.array().cast("array<string>")), lambda v: F.struct(F.lit(f).alias("field"), v.alias("value"))))
    pairs = base.select(F.inline(F.concat(*parts)))
    counts = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= mincount)
    return global_rank(counts, ["field"], [F.desc("n"), F.asc("value")]).select("field", "value", "n", "rank")


def search_with_facets(index: SearchIndex, corpus: DataFrame, requests: DataFrame, tag_field: str, k_facets: int = 10) -> DataFrame:
    """Per ranked request, the tag values among its top hits, counted and ranked (top ``k_facets``)."""
    hits = rank_bm25(index, requests)
    tags = corpus.select(KEY, F.array_distinct(F.array_compact(f"`{tag_field}`")).alias("_tags"))
    per_hit = hits.join(tags, KEY).select("query_id", KEY, F.explode("_tags").alias("value"))
    counts = per_hit.groupBy("query_id", "value").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, ["query_id"], [F.desc("n"), F.asc("value")], k_facets).select(
        "query_id", "value", "n", F.col("rank").cast("int")
    )


def match_all(corpus: DataFrame, columns: list[str], start: int = 0, rows: int = 10) -> DataFrame:
    """One page of every document by key, score 1.0: a bounded top-(start+rows) sort."""
    page = corpus.select(KEY, *columns).orderBy(F.asc(KEY)).limit(start + rows)
    ranked = top_k(page.withColumn("_g", F.lit(0)), ["_g"], [F.asc(KEY)], start + rows)
    return ranked.filter(F.col("rank") > start).select(
        F.col("rank").cast("int"), KEY, *columns, F.lit(1.0).alias("score")
    )


def sort_missing_last(corpus: DataFrame, value: Column, k: int = 20) -> DataFrame:
    """Top k in each direction by a string value, missing values last both ways, ties by key."""
    base = corpus.select(KEY, value.alias("value"))
    out = []
    for direction, order in (("asc", F.col("value").asc_nulls_last()), ("desc", F.col("value").desc_nulls_last())):
        page = base.orderBy(order, F.asc(KEY)).limit(k).withColumn("direction", F.lit(direction))
        out.append(top_k(page, ["direction"], [order, F.asc(KEY)], k))
    return out[0].unionByName(out[1]).select("direction", F.col("rank").cast("int"), KEY, "value")


def random_key(seed: int) -> Column:
    """A sort key that depends only on the seed and the document key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(KEY)))


def sort_random(corpus: DataFrame, seed: int = 42, k: int = 100) -> DataFrame:
    page = corpus.select(KEY, random_key(seed).alias("_r")).orderBy("_r", KEY).limit(k)
    ranked = top_k(page.withColumn("_g", F.lit(0)), ["_g"], [F.asc("_r"), F.asc(KEY)], k)
    return ranked.select(F.col("rank").cast("int"), KEY)


def _typed(requests: DataFrame) -> DataFrame:
    req = requests.withColumn("prefix", F.lower(F.trim("text")))
    return req.filter(F.col("prefix").isNotNull() & (F.col("prefix") != ""))


def _words_by_prefix(corpus: DataFrame, typed: DataFrame, field: str, max_len: int) -> DataFrame:
    """``prefix, id, n_words`` for each distinct prefix in ``typed``: how many words of the document start with it.

    Words are white-space tokens, lower-cased; their prefixes (up to ``max_len`` characters)
    are joined to the requested prefixes, filtered before counting.
    """
    wanted = broadcast_if_small(typed.select("prefix").distinct())
    words = corpus.select(KEY, F.explode(ws_array(F.col(f"`{field}`"))).alias("word")).withColumn("word", lower_simple("word"))
    n = F.length("word")
    grams = words.select(KEY, F.explode(F.when(n >= 1, F.sequence(F.lit(1), F.least(n, F.lit(max_len))))).alias("L"), "word")
    grams = grams.select(KEY, F.substring("word", F.lit(1), F.col("L")).alias("prefix")).join(wanted, "prefix", "left_semi")
    return grams.groupBy("prefix", KEY).agg(F.count(F.lit(1)).alias("n_words"))


def match_prefix(corpus: DataFrame, requests: DataFrame, field: str, max_len: int = 100) -> DataFrame:
    """Every document whose field has words starting with the typed prefix, and how many."""
    typed = _typed(requests).select("query_id", "prefix")
    return _words_by_prefix(corpus, typed, field, max_len).join(broadcast_if_small(typed), "prefix").select("query_id", KEY, "n_words")


def suggest_prefix(corpus: DataFrame, requests: DataFrame, field: str, default_k: int = DEFAULT_K, max_len: int = 100) -> DataFrame:
    """The first ``k`` documents for each typed prefix, most matching words first.

    Requests with the same prefix share one order, so documents are ranked once for each distinct prefix.
    """
    typed = _typed(requests).select("query_id", "prefix", F.coalesce("k", F.lit(default_k)).alias("k"))
    found = _words_by_prefix(corpus, typed, field, max_len)
    ranked = top_k(found, ["prefix"], [F.desc("n_words"), F.asc(KEY)], max_k(requests, default_k))
    ranked = ranked.join(broadcast_if_small(typed), "prefix").filter(F.col("rank") <= F.col("k"))
    return ranked.select("query_id", F.col("rank").cast("int"), KEY, "n_words")


def match_any_term(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Every document that holds at least one word of the request text: what a ranked search can return."""
    terms = query_terms(requests).select("query_id", "field", "term").distinct()
    ensure_checkpoint_dir(terms.sparkSession)
    held = index.postings_for(terms).select(_word("field", "term"), KEY)
    return match_clauses(held, terms.select("query_id", F.lit("should").alias("clause"), _word("field", "term")), requests.withColumn("op", F.lit("OR")))


def count_found(requests: DataFrame, *hits: DataFrame) -> DataFrame:
    """How many documents each request found, 0 included; ``hits`` hold each pair of request and document once."""
    found = hits[0].select("query_id", KEY)
    for more in hits[1:]:
        found = found.unionByName(more.select("query_id", KEY))
    counts = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_found"))
    return requests.select("query_id", "kind").join(counts, "query_id", "left").select("query_id", "kind", F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"))


def wildcard_to_like(c: Column) -> Column:
    """``*`` and ``?`` to LIKE's ``%`` and ``_``, every other character literal."""
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), "%", r"\\%"), "_", r"\\_")
    return F.translate(escaped, "*?", "%_")


def match_wildcard(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Documents holding a term that fits a wildcard pattern; ``n_terms`` distinct matching terms.

    Patterns are matched against the distinct terms, and only matching terms are looked up in the
    documents.  A pattern meets only the terms that share an anchor with it: up to ``ANCHOR`` fixed
    characters at its start, at its end or, as in ``*abc*``, between two wildcards, wherever it has most.
    Requests with the same pattern share one search, named by the first of them; its hits are handed to each of
    them last, so the answers, far more than documents or requests, are neither shuffled nor grouped.
    """
    text = lower_simple("text")

    def anchor(mark: str, fixed: Column) -> Column:
        return F.struct(F.length(fixed).alias("size"), F.concat(F.lit(mark), fixed).alias("anchor"))

    head, tail = F.regexp_extract(text, r"\A[^*?]*", 0), F.regexp_extract(text, r"[^*?]*\z", 0)
    inner = F.transform(F.split(text, "[*?]"), lambda run: anchor("*", F.left(run, F.lit(ANCHOR))))
    best = F.greatest(anchor("^", F.left(head, F.lit(ANCHOR))), anchor(">", F.right(tail, F.lit(ANCHOR))), F.array_max(inner))
    pats = requests.filter(F.col("text").isNotNull()).select("query_id", "field", wildcard_to_like(text).alias("pattern"), best["anchor"].alias("anchor"))
    first = F.min("query_id").over(Window.partitionBy("field", "pattern"))
    pats = pats.withColumn("_search", first)
    searches = broadcast_if_small(pats.select("_search", "field", "pattern", "anchor").distinct())

    def pieces(size: int) -> Column:
        starts = F.when(F.length("term") >= size, F.sequence(F.lit(1), F.length("term") - size + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.concat(F.lit("*"), F.substring("term", at, F.lit(size))))

    sizes = range(1, ANCHOR + 1)
    ends = F.array(F.lit("^"), *(F.concat(F.lit("^"), F.left("term", F.lit(n))) for n in sizes), *(F.concat(F.lit(">"), F.right("term", F.lit(n))) for n in sizes))
    terms = (index.terms if index.tokens is None else index.tokens).select("field", "term").distinct()
    terms = terms.select("field", "term", F.explode(F.array_distinct(F.concat(ends, *map(pieces, sizes)))).alias("anchor"))
    ensure_checkpoint_dir(terms.sparkSession)
    matched = terms.join(searches, ["field", "anchor"]).filter(F.expr("term like pattern"))
    matched = matched.groupBy("field", "term").agg(F.collect_list("_search").alias("_searches")).checkpoint()
    hits = index.postings_for(matched).select("field", "term", KEY).join(broadcast_if_small(matched), ["field", "term"])
    found = hits.select(KEY, F.explode("_searches").alias("_search")).groupBy("_search", KEY).agg(F.count(F.lit(1)).alias("n_terms"))
    return found.join(broadcast_if_small(pats.select("_search", "query_id")), "_search").select("query_id", KEY, "n_terms")


def match_path_below(corpus: DataFrame, requests: DataFrame, field: str) -> DataFrame:
    """Documents at or below the requested folder: one of the path's prefixes equals it."""
    prefixes = corpus.select(KEY, F.explode(path_prefixes(F.col(f"`{field}`"))).alias("prefix")).distinct()
    req = requests.select("query_id", F.col("text").alias("prefix")).filter(F.col("prefix").isNotNull()).distinct()
    return prefixes.repartition(spread(prefixes), KEY).join(broadcast_if_small(req), "prefix").select("query_id", KEY)


def match_path_above(corpus: DataFrame, requests: DataFrame, field: str) -> DataFrame:
    """Documents at or above the requested path: the document's path is one of its prefixes."""
    req = requests.select("query_id", F.explode(path_prefixes("text")).alias("prefix")).distinct()
    docs = corpus.select(KEY, F.col(f"`{field}`").alias("prefix")).filter(F.col("prefix").isNotNull()).distinct()
    return docs.repartition(spread(docs), KEY).join(broadcast_if_small(req), "prefix").select("query_id", KEY)


def filter_range(
    corpus: DataFrame, requests: DataFrame, field: str, value: Column, bound_parser, is_array: bool = False
) -> DataFrame:
    """Documents whose value (or any array item) lies in a request's range, open or closed ends.

    Null and NaN values never match; a request with lo > hi matches nothing.  Values and ranges
    meet through buckets, so no request is compared with values far outside its range.
    """
    req = requests.filter(F.col("field") == field).select(
        "request_id",
        bound_parser(F.col("lo")).alias("_lo"),
        bound_parser(F.col("hi")).alias("_hi"),
        F.col("lo").isNull().alias("_lo_open"),
        F.col("hi").isNull().alias("_hi_open"),
        "lo_inclusive",
        "hi_inclusive",
    ).filter((F.col("_lo_open") | F.col("_lo").isNotNull()) & (F.col("_hi_open") | F.col("_hi").isNotNull())).distinct()
    docs = corpus.select(KEY, F.explode(F.array_compact(value)).alias("_v")) if is_array else corpus.select(KEY, value.alias("_v"))
    docs = docs.filter(F.col("_v").isNotNull())
    if isinstance(docs.schema["_v"].dataType, (T.DoubleType, T.FloatType)):
        docs = docs.filter(~F.isnan("_v"))
    # Of a document's values in a range only the smallest counts: the one before it lies below the range.  So each
    # pair comes once, and the pairs, far more than documents or requests, need no shuffle.
    docs = docs.distinct().repartition(spread(docs), KEY).withColumn("_before", F.lag("_v").over(Window.partitionBy(KEY).orderBy("_v")))
    v = F.col("_v")

    def above_lo(x: Column) -> Column:
        return F.col("_lo_open") | F.when(F.col("lo_inclusive"), x >= F.col("_lo")).otherwise(x > F.col("_lo"))

    lo_ok = above_lo(v) & (F.col("_before").isNull() | ~above_lo(F.col("_before")))
    hi_ok = F.col("_hi_open") | F.when(F.col("hi_inclusive"), v <= F.col("_hi")).otherwise(v < F.col("_hi"))
    cuts = range_cuts(req, ["_lo", "_hi"])
    wanted = req.withColumn("_bucket", F.explode(buckets_between(F.col("_lo"), F.col("_hi"), cuts)))
    j = docs.withColumn("_bucket", bucket_of(v, cuts)).join(broadcast_if_small(wanted), "_bucket").filter(lo_ok & hi_ok)
    return j.select("request_id", KEY)
