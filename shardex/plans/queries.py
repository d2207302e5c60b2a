"""Ready-made jobs over a folder of input tables, each a function of ``(spark, folder)``.

The folder holds one Parquet file per table (``stat_records``, ``gene_profiles``,
``annotations``, the request tables and the small lookup tables).  Every job reads whole
tables; jobs that write an index put it in a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.functions.ranking import in_bounded_tasks
from shardex.functions.scalars import (
    INT_MAX, INT_MIN, lower_simple, parse_instant, shard_of, text_to_double, text_to_float, text_to_int, text_to_long,
)
from shardex.operators import analysis as A
from shardex.operators import conform as C
from shardex.operators import index_build as IB
from shardex.operators import search as S
from shardex.operators import sketches as SK
from shardex.operators.chains import Lists, analyze, analyze_corpus, spelling_variants
from shardex.plans import jobs as J
from shardex.session import ensure_checkpoint_dir, session_tz, work_path
from shardex.sources import index_store as IS
from shardex.sources.parquet import scan_parquet, table

ANN_KEY = "id"
SEARCH_FIELDS_MAIN = ["body_txt_en", "title_t"]
RANGE_FIELDS = {
    "size_i": (text_to_int, False),
    "weight_d": (text_to_double, False),
    "score_f": (text_to_float, False),
    "count_l": (text_to_long, False),
    "sizes_is": (text_to_int, True),
    "seen_dt": (parse_instant, False),
}
POINT_FIELDS = {"site_p": False, "sites_ps": True}


# ----------------------------------------------------------------------------- inputs


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name)


def annotations_corpus(spark: SparkSession, folder: str, columns: Iterable[str]) -> DataFrame:
    """Annotations with a key, one row per key: the latest by ``updated``.

    Only the key, ``updated`` and ``columns`` are read.  All branches of a job must share one
    corpus, since the columns also decide which of two equally new rows survives.
    """
    needed = dict.fromkeys([ANN_KEY, "updated", *columns])
    return IB.latest_documents(_t(spark, folder, "annotations").select(*needed), ANN_KEY, "updated")


def all_annotation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every annotations row (null and repeated ids too), each with its own row key."""
    return A.with_row_key(_t(spark, folder, "annotations"))


def _row_values(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    return A.text_values(all_annotation_rows(spark, folder), fields, keys=["_row", ANN_KEY])


def _requests(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return _t(spark, folder, "search_requests").filter(F.col("kind") == kind)


def _lists(spark: SparkSession, folder: str) -> Lists:
    return Lists(_t(spark, folder, "word_lists"), _t(spark, folder, "synonym_rules"))


def _schema(spark: SparkSession, folder: str, name: str) -> list[C.FieldSpec]:
    return C.declared_schema(_t(spark, folder, "field_specs"), name)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != ANN_KEY]


def search_index(spark: SparkSession, folder: str, requests: DataFrame, corpus: DataFrame | None = None) -> IB.SearchIndex:
    """An index of the text columns the requests name; ``corpus`` must hold them if it is given."""
    fields = requested_fields(spark, folder, requests)
    return IB.SearchIndex.from_corpus(corpus if corpus is not None else annotations_corpus(spark, folder, fields), fields)


def requested_fields(spark: SparkSession, folder: str, requests: DataFrame) -> list[str]:
    """The text columns of the annotations that the requests name (column names only reach the driver)."""
    names = _string_columns(_t(spark, folder, "annotations"))
    wanted = [r["field"] for r in requests.filter(F.col("field").isin(names)).select("field").distinct().collect()]
    return sorted(wanted) or names[:1]


# ----------------------------------------------------------------------------- source, conformance


def read_source_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records with the schema their files carry."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/stat_records.parquet")


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty earliest raw records by arrival, for a trial build."""
    df = _t(spark, folder, "stat_records")
    return C.limit_rows(df, 50, ["loaded_at", "doc_id"]).select("doc_id", "raw_data", "batch_seq", "loaded_at")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard number (of 100) for every keyed raw record."""
    df = _t(spark, folder, "stat_records").filter(F.col("doc_id").isNotNull())
    return df.select("doc_id", shard_of("doc_id", 100).alias("shard"))


def stamp_version(spark: SparkSession, folder: str) -> DataFrame:
    """Build number 7 stamped on every gene profile."""
    return C.stamp_version(_t(spark, folder, "gene_profiles"), 7).select("gene_id", C.VERSION)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every raw record by ``batch_seq``."""
    df = _t(spark, folder, "stat_records")
    return C.dedup_by_key(df, "doc_id", "batch_seq").select("doc_id", "batch_seq", "raw_data", "data_point")


def project_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records projected on the declared ``raw`` schema."""
    return C.project_declared(_t(spark, folder, "stat_records"), _schema(spark, folder, "raw"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Measured values as doubles; text that is not a number becomes null."""
    df = _t(spark, folder, "stat_records")
    return df.select("doc_id", F.col("data_point").alias("raw"), text_to_double("data_point").alias("value"))


def coerce_numeric_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Time series as arrays of doubles, null and non-numeric items dropped."""
    df = _t(spark, folder, "stat_records")
    return df.select("doc_id", C.compact_array(F.transform("series", lambda x: text_to_double(x))).alias("values"))


def compact_multivalued(spark: SparkSession, folder: str) -> DataFrame:
    """Gene synonyms and scores with null items dropped and empty arrays as missing."""
    df = _t(spark, folder, "gene_profiles")
    return df.select("gene_id", C.compact_array(F.col("synonyms")).alias("synonyms"), C.compact_array(F.col("screen_scores")).alias("screen_scores"))


def conform_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The field list type inference gives the gene profiles."""
    return C.inferred_schema_frame(_t(spark, folder, "gene_profiles")).select(
        "name", "type", "multi_valued", "indexed", "stored", "required", "is_key"
    )


def conform_inferred_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The field list the original converter's type map gives the gene profiles."""
    specs = C.inferred_fields(_t(spark, folder, "gene_profiles").schema, typed=False)
    return spark.createDataFrame([(s.name, s.type, s.multi_valued) for s in specs], "name string, type string, multi_valued boolean")


def conform_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Field type of every annotations column by name pattern."""
    return C.conform_dynamic(_t(spark, folder, "annotations"), _t(spark, folder, "field_specs")).drop("col_idx")


def coerce_boolean_binary(spark: SparkSession, folder: str) -> DataFrame:
    return C.coerce_boolean_binary(_t(spark, folder, "annotations"), ANN_KEY, "flag_b", "blob")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date text of records and annotations as UTC instants in milliseconds."""
    stat = _t(spark, folder, "stat_records").select(
        F.lit("stat_records").alias("source"), F.col("doc_id").alias("row_key"), F.col("observed_at").alias("raw")
    )
    ann = _t(spark, folder, "annotations").select(
        F.lit("annotations").alias("source"), F.col(ANN_KEY).alias("row_key"), F.col("seen_dt").alias("raw")
    )
    both = stat.unionByName(ann)
    return both.withColumn("ts", parse_instant("raw"))


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A key for every annotation: its id, else a hash of its content."""
    df = _t(spark, folder, "annotations")
    return C.assign_keys(df, [ANN_KEY], key="_key").select(F.col(ANN_KEY).alias("src_id"), F.col("_key").alias("key"))


def _measure_conformed(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_declared(_t(spark, folder, "stat_records"), _schema(spark, folder, "measure"), session_tz(spark))


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record that breaks the ``measure`` schema, with its rule codes."""
    return C.validate_documents(_measure_conformed(spark, folder), "doc_id")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of the ``measure`` build, read back from its quarantine table."""
    path = work_path(spark, "measure-index")
    t = J.build_declared(_t(spark, folder, "stat_records"), _schema(spark, folder, "measure"), path, on_error="quarantine")
    return t.quarantine.select("doc_id", "errors", "row_text")


def split_stored_indexed(spark: SparkSession, folder: str) -> DataFrame:
    specs = _schema(spark, folder, "raw")
    docs, _ = J.declared_documents(_t(spark, folder, "stat_records"), specs, "batch_seq")
    return C.split_stored_indexed(docs, specs, "doc_id", session_tz(spark))


def field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse values of the inferred gene documents."""
    docs, _ = J.inferred_documents(_t(spark, folder, "gene_profiles"), "gene_id", 1, 100, True, session_tz(spark))
    return C.field_values(docs, C.KEY, (C.VERSION, C.SHARD), session_tz(spark))


# ----------------------------------------------------------------------------- analysis


def _out(tokens: DataFrame, *cols: str) -> DataFrame:
    return tokens.select(*cols)


def tokenize_standard(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.tokenize_standard(_row_values(spark, folder, ["body_txt_en"]), ["_row", ANN_KEY]), ANN_KEY, "value_idx", "pos", "term")


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.tokenize_whitespace(_row_values(spark, folder, ["note_txt_en_split"]), ["_row", ANN_KEY]), ANN_KEY, "value_idx", "pos", "term")


def tokenize_keyword(spark: SparkSession, folder: str) -> DataFrame:
    vals = _row_values(spark, folder, ["tags_ss", "gene_acc_s"])
    return _out(A.tokenize_keyword(vals, ["_row", ANN_KEY]), ANN_KEY, "field", "value_idx", "pos", "term")


def tokenize_thai(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.tokenize_thai(_row_values(spark, folder, ["body_txt_th"]), ["_row", ANN_KEY]), ANN_KEY, "value_idx", "pos", "term")


def expand_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.expand_paths(_row_values(spark, folder, ["path_descendent_path"]), ["_row", ANN_KEY]), ANN_KEY, "pos", "term")


def extract_emails_urls(spark: SparkSession, folder: str) -> DataFrame:
    vals = _row_values(spark, folder, ["contact", "body_txt_en"])
    return _out(A.extract_emails_urls(vals, ["_row", ANN_KEY]), ANN_KEY, "field", "pos", "kind", "term")


def _std_en(spark: SparkSession, folder: str, field: str = "body_txt_en") -> DataFrame:
    return A.tokenize_standard(_row_values(spark, folder, [field]), ["_row", ANN_KEY])


def fold_case(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.fold_case(_std_en(spark, folder), "en", dst="folded"), ANN_KEY, "pos", "term", "folded")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    tokens = A.fold_case(_std_en(spark, folder))
    stop = _lists(spark, folder).words("stop_en")
    return _out(A.remove_stopwords(tokens, stop), ANN_KEY, "pos", "term")


def strip_clitics(spark: SparkSession, folder: str) -> DataFrame:
    lists = _lists(spark, folder)
    fr = A.strip_elision(_std_en(spark, folder, "body_txt_fr"), lists.words("articles_fr"))
    en = A.strip_possessive(_std_en(spark, folder, "body_txt_en"))
    return _out(fr.unionByName(en), ANN_KEY, "field", "pos", "term")


def normalize_script(spark: SparkSession, folder: str) -> DataFrame:
    de = A.normalize_german(A.fold_case(_std_en(spark, folder, "body_txt_de")))
    cjk = _row_values(spark, folder, ["body_txt_cjk"]).select(
        ANN_KEY, "field", F.lit(0).alias("pos"), A.fold_width("value").alias("term")
    )
    return _out(de, ANN_KEY, "field", "pos", "term").unionByName(cjk)


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    ws = A.fold_case(A.tokenize_whitespace(_row_values(spark, folder, ["note_txt_en_split"]), ["_row", ANN_KEY]))
    return _out(A.clean_tokens(ws, "[^a-z]", "", 2, 18), ANN_KEY, "pos", "term")


def _synonym_tokens(spark: SparkSession, folder: str) -> DataFrame:
    rows = in_bounded_tasks(all_annotation_rows(spark, folder), "_row")
    values = A.text_values(rows, ["body_txt_en"], keys=["_row", ANN_KEY])
    tokens = A.fold_case(A.tokenize_standard(values, ["_row", ANN_KEY]))
    return A.expand_synonyms(tokens, _t(spark, folder, "synonym_rules"), ["_row", ANN_KEY])


def expand_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    return _out(_synonym_tokens(spark, folder), ANN_KEY, "pos", "term")


def dedup_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.dedup_tokens(_synonym_tokens(spark, folder), ["_row", ANN_KEY]), ANN_KEY, "pos", "term")


def split_word_parts(spark: SparkSession, folder: str) -> DataFrame:
    vals = _row_values(spark, folder, ["note_txt_en_split"])
    return _out(A.split_word_parts(vals, ["_row", ANN_KEY]), ANN_KEY, "pos", "term")


def edge_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    ws = A.fold_case(A.tokenize_whitespace(_row_values(spark, folder, ["title_t"]), ["_row", ANN_KEY]))
    return _out(A.edge_ngrams(ws, 1, 100), ANN_KEY, "pos", "term")


def word_shingles(spark: SparkSession, folder: str) -> DataFrame:
    return _out(A.word_shingles(_row_values(spark, folder, ["body_txt_en"]), ["_row", ANN_KEY]), ANN_KEY, "pos", "term")


def cjk_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    vals = _row_values(spark, folder, ["body_txt_cjk"]).withColumn("value", A.fold_width("value"))
    return _out(A.cjk_bigrams(vals, ["_row", ANN_KEY]), ANN_KEY, "pos", "term")


def offset_positions(spark: SparkSession, folder: str) -> DataFrame:
    return A.offset_positions(_t(spark, folder, "annotations"), "tags_ss", [ANN_KEY]).select(ANN_KEY, "value_idx", "pos", "term")


def _dynamic_text_types(spark: SparkSession, folder: str) -> dict[str, str]:
    types = J.dynamic_field_types(_t(spark, folder, "annotations"), _t(spark, folder, "field_specs"))
    return {c: t for c, t, _, kept in types if kept and c != ANN_KEY and (t in C.TEXT_TYPES or t in ("string", "strings"))}


def analyze_corpus_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index-side tokens of every text field of the annotations, by the field's type."""
    types = _dynamic_text_types(spark, folder)
    return analyze_corpus(annotations_corpus(spark, folder, types), types, _lists(spark, folder))


# Text fields of the annotations that requests search by analysed words, and their types.
CHAIN_FIELDS = {
    "title_t": "text_general", "attr_size_i": "text_general", "term_txt_rev": "text_general_rev", "body_txt_en": "text_en",
    "note_txt_en_split": "text_en_splitting", "body_txt_de": "text_de", "body_txt_es": "text_es", "body_txt_fr": "text_fr",
}


def report_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spellings in use of every word that compound-joining analysis treats as one term."""
    field = "note_txt_en_split"
    corpus = annotations_corpus(spark, folder, [*SEARCH_FIELDS_MAIN, field])
    return spelling_variants(A.text_values(corpus, [field]), _lists(spark, folder))


# ----------------------------------------------------------------------------- index statistics


def _main_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return IB.standard_tokens(A.text_values(annotations_corpus(spark, folder, SEARCH_FIELDS_MAIN), SEARCH_FIELDS_MAIN))


def build_postings(spark: SparkSession, folder: str) -> DataFrame:
    return IB.build_postings(_main_tokens(spark, folder))


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return IB.term_stats(IB.build_postings(_main_tokens(spark, folder)))


def field_stats(spark: SparkSession, folder: str) -> DataFrame:
    return IB.field_stats(IB.field_lengths(_main_tokens(spark, folder)))


def approx_term_doc_freq(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_term_doc_freq(_main_tokens(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_top_terms(_main_tokens(spark, folder), 100)


# ----------------------------------------------------------------------------- search


def facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.facet_counts(annotations_corpus(spark, folder, ["tags_ss", "gene_acc_s"]), ["tags_ss", "gene_acc_s"], {"tags_ss"})


def match_all(spark: SparkSession, folder: str) -> DataFrame:
    return S.match_all(annotations_corpus(spark, folder, ["title_t", "gene_acc_s"]), ["title_t", "gene_acc_s"], 0, 10)


def sort_missing_last(spark: SparkSession, folder: str) -> DataFrame:
    return S.sort_missing_last(annotations_corpus(spark, folder, ["label_s_lower"]), lower_simple("label_s_lower"), 20)


def sort_random(spark: SparkSession, folder: str) -> DataFrame:
    return S.sort_random(annotations_corpus(spark, folder, []), 42, 100)


def get_by_key(spark: SparkSession, folder: str) -> DataFrame:
    stored = ["title_t", "gene_acc_s", "body_txt_en"]
    return S.get_by_key(annotations_corpus(spark, folder, stored), _requests(spark, folder, "key"), stored)


def match_terms(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "terms")
    return S.match_terms(search_index(spark, folder, req), req)


def rank_bm25(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "bm25")
    return S.rank_bm25(search_index(spark, folder, req), req)


def filtered_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked search limited to documents seen from 2020 up to (not including) 2023."""
    req = _requests(spark, folder, "bm25")
    corpus = annotations_corpus(spark, folder, [*requested_fields(spark, folder, req), "seen_dt"])
    seen = F.unix_micros(parse_instant("seen_dt"))
    start, end = parse_instant(F.lit("2020-01-01T00:00:00Z")), parse_instant(F.lit("2023-01-01T00:00:00Z"))
    allowed = corpus.filter((seen >= F.unix_micros(start)) & (seen < F.unix_micros(end))).select(ANN_KEY)
    return S.rank_bm25(search_index(spark, folder, req, corpus), req, allowed=allowed)


def rank_bm25_analyzed(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 top-k where documents and request text go through the searched field's own chain.

    Documents take the field type's index-side chain (stop words, stemming, word parts, ...)
    and requests its query-side chain (synonyms included), as a search on that field type
    analyses both; statistics come from the index-side tokens.
    """
    req = _requests(spark, folder, "bm25")
    types = _dynamic_text_types(spark, folder)
    named = req.filter(F.col("field").isin(list(types))).select("field").distinct().collect()
    fields = sorted(r["field"] for r in named)
    if not fields:
        return spark.createDataFrame([], "query_id bigint, rank int, id string, score double")
    lists = _lists(spark, folder)
    corpus = annotations_corpus(spark, folder, fields)
    # The analysed tokens and query terms feed postings, statistics and lengths; each is
    # materialized once in the shared checkpoint folder so the chains run a single time.
    ensure_checkpoint_dir(spark)
    tokens = analyze_corpus(corpus, {f: types[f] for f in fields}, lists, "index").checkpoint(eager=True)
    values = req.filter(F.col("text").isNotNull()).select(
        "query_id", "field", F.lit(0).alias("value_idx"), F.col("text").alias("value")
    )
    qterms = None
    for f in fields:
        t = analyze(values.filter(F.col("field") == f), types[f], lists, "query", ["query_id"]).select("query_id", "field", "term")
        qterms = t if qterms is None else qterms.unionByName(t)
    return S.rank_bm25(IB.SearchIndex.from_tokens(tokens), req, terms=qterms.checkpoint(eager=True))


def rank_multi_field(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "bm25")
    index = IB.SearchIndex.from_corpus(annotations_corpus(spark, folder, SEARCH_FIELDS_MAIN), SEARCH_FIELDS_MAIN)
    return S.rank_multi_field(index, req, {"title_t": 2.0, "body_txt_en": 1.0}, 0.0)


def report_min_match(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents each ranked search still finds as more of its words are required in title or body."""
    index = IB.SearchIndex.from_corpus(annotations_corpus(spark, folder, SEARCH_FIELDS_MAIN), SEARCH_FIELDS_MAIN)
    return S.count_by_min_match(index, _requests(spark, folder, "bm25"), ["title_t", "body_txt_en"])


def match_phrase(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "phrase")
    return S.match_phrase(search_index(spark, folder, req), req)


def search_with_facets(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "bm25")
    corpus = annotations_corpus(spark, folder, [*requested_fields(spark, folder, req), "tags_ss"])
    return S.search_with_facets(search_index(spark, folder, req, corpus), corpus, req, "tags_ss", 10)


def answer_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """How many annotations each logged search request finds, whatever its kind."""
    log = _t(spark, folder, "search_requests")
    by_kind = {k: log.filter(F.col("kind") == k) for k in ("bm25", "terms", "phrase", "prefix", "wildcard", "path_below", "path_above", "key")}
    indexed = log.filter(F.col("kind").isin("bm25", "terms", "phrase", "wildcard"))
    title, path = "title_t", "path_descendent_path"
    corpus = annotations_corpus(spark, folder, [*requested_fields(spark, folder, indexed), title, path])
    index = search_index(spark, folder, indexed, corpus)
    return S.count_found(
        log, S.match_any_term(index, by_kind["bm25"]), S.match_terms(index, by_kind["terms"]), S.match_phrase(index, by_kind["phrase"]),
        S.match_wildcard(index, by_kind["wildcard"]), S.match_prefix(corpus, by_kind["prefix"].filter(F.col("field") == title), title),
        S.match_path_below(corpus, by_kind["path_below"].filter(F.col("field") == path), path),
        S.match_path_above(corpus, by_kind["path_above"].filter(F.col("field") == path), path), S.get_by_key(corpus, by_kind["key"], []),
    )


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    corpus = annotations_corpus(spark, folder, RANGE_FIELDS)
    req = _t(spark, folder, "range_requests")
    out = None
    for field, (parser, is_array) in RANGE_FIELDS.items():
        src = corpus.schema[field].dataType
        value = parse_instant(F.col(field)) if field == "seen_dt" else F.col(field)
        if isinstance(src, T.FloatType):
            parser = text_to_float
        r = S.filter_range(corpus, req, field, value, parser, is_array)
        out = r if out is None else out.unionByName(r)
    return out


def suggest_prefix(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "prefix").filter(F.col("field") == "title_t")
    return S.suggest_prefix(annotations_corpus(spark, folder, ["title_t"]), req, "title_t")


def match_wildcard(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "wildcard")
    return S.match_wildcard(search_index(spark, folder, req), req)


def match_path_below(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "path_below").filter(F.col("field") == "path_descendent_path")
    return S.match_path_below(annotations_corpus(spark, folder, ["path_descendent_path"]), req, "path_descendent_path")


def match_path_above(spark: SparkSession, folder: str) -> DataFrame:
    req = _requests(spark, folder, "path_above").filter(F.col("field") == "path_descendent_path")
    return S.match_path_above(annotations_corpus(spark, folder, ["path_descendent_path"]), req, "path_descendent_path")


# ----------------------------------------------------------------------------- places and money


# ----------------------------------------------------------------------------- builds and sinks


def _declared_build(spark: SparkSession, folder: str, name: str = "declared-index", df: DataFrame | None = None,
                    shards: int = 100, schema: str = "raw") -> tuple[str, IS.IndexTables]:
    path = work_path(spark, name)
    src = df if df is not None else _t(spark, folder, "stat_records")
    return path, J.build_declared(src, _schema(spark, folder, schema), path, "batch_seq", shards=shards)


def build_declared_index(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-schema index of the raw records; its documents read back from disk."""
    _, t = _declared_build(spark, folder)
    return t.docs.select("doc_id", "raw_data", C.VERSION, F.col("shard").cast("int"))


def build_measure_index(spark: SparkSession, folder: str) -> DataFrame:
    _, t = _declared_build(spark, folder, "measure-index", schema="measure")
    return t.docs.select(
        "doc_id", "raw_data", "gene_acc", "centre", "data_point", "series", "sample_count", "observed_at", C.VERSION,
        F.col("shard").cast("int"),
    )


def build_inferred_index(spark: SparkSession, folder: str) -> DataFrame:
    path = work_path(spark, "inferred-index")
    t = J.build_inferred(_t(spark, folder, "gene_profiles"), path, "gene_id", 1, 100)
    cols = [c for c in t.docs.columns if c != "shard"]
    return t.docs.select(*cols, F.col("shard").cast("int"))


def build_dynamic_index(spark: SparkSession, folder: str) -> DataFrame:
    """Name-typed index of the annotations; the row counts of its tables as written."""
    path = work_path(spark, "dynamic-index")
    J.build_dynamic(_t(spark, folder, "annotations"), _t(spark, folder, "field_specs"), _lists(spark, folder), path)
    return IS.table_counts(spark, path)


def build_gene_index(spark: SparkSession, folder: str) -> DataFrame:
    """One searchable document for each gene, from its measurements and annotations."""
    tables = (_t(spark, folder, n) for n in ("gene_profiles", "stat_records", "annotations"))
    docs = J.build_genes(*tables, work_path(spark, "gene-index")).docs
    return docs.select(*[f.name for f in J.GENE_FIELDS], F.col("shard").cast("int"))


def build_suggest_index(spark: SparkSession, folder: str) -> DataFrame:
    """How often each beginning of a title word, or a synonym of it, comes out for a document."""
    values = A.text_values(annotations_corpus(spark, folder, ["title_t"]), ["title_t"])
    counts = analyze(values, "text_ngram", _lists(spark, folder)).groupBy("term", ANN_KEY).agg(F.count("*").alias("tf"))
    path = work_path(spark, "suggest-index")
    counts.repartitionByRange("term", ANN_KEY).sortWithinPartitions("term", ANN_KEY).write.parquet(path)
    return spark.read.parquet(path)


def write_index(spark: SparkSession, folder: str) -> DataFrame:
    path, _ = _declared_build(spark, folder, "written-index")
    return IS.table_counts(spark, path)


def rebuild_index(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-shard build replaced in place by an 8-shard build of the early batches."""
    path, _ = _declared_build(spark, folder, "rebuilt-index")
    early = _t(spark, folder, "stat_records").filter(F.col("batch_seq") <= 10)
    J.build_declared(early, _schema(spark, folder, "raw"), path, "batch_seq", shards=8)
    return spark.read.parquet(f"{path}/docs").select("doc_id", C.VERSION, F.col("shard").cast("int"))


def compact_index(spark: SparkSession, folder: str) -> DataFrame:
    src, _ = _declared_build(spark, folder, "compact-source")
    dst = work_path(spark, "compacted-index")
    IS.compact_index(spark, src, dst, "doc_id", 1)
    return spark.read.parquet(f"{dst}/docs").select("doc_id", "raw_data", C.VERSION, F.col("shard").cast("int"))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    _, t = _declared_build(spark, folder, "manifest-index")
    return IS.shard_manifest(t.docs, "doc_id")


def publish_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the declared index to a fresh target; report whether it was written and its size."""
    _, t = _declared_build(spark, folder, "publish-staging")
    target = work_path(spark, "published-index")
    published = IS.publish_if_absent(t, target)
    docs = spark.read.parquet(f"{target}/docs")
    return docs.agg(F.count(F.lit(1)).alias("n_docs")).select(F.lit(published).alias("published"), "n_docs")


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = J.inferred_documents(_t(spark, folder, "gene_profiles"), "gene_id", 1, 100, True, session_tz(spark))
    path = work_path(spark, "export")
    IS.export_documents(docs, path)
    return IS.read_exported(spark, path, C.KEY)


def merge_indexes(spark: SparkSession, folder: str) -> DataFrame:
    stat = _t(spark, folder, "stat_records")
    specs = _schema(spark, folder, "raw")
    a, _ = _declared_build(spark, folder, "merge-a", stat.filter(F.col("batch_seq") <= 25))
    b, _ = _declared_build(spark, folder, "merge-b", stat.filter(F.col("batch_seq") >= 15))
    out = work_path(spark, "merged-index")
    t = J.merge_indexes(spark, [a, b], specs, "doc_id", out)
    return t.docs.select("doc_id", "raw_data", C.VERSION, F.col("shard").cast("int"))


def reconcile_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, rejected, superseded and indexed in each load batch of the measurement build."""
    _, t = _declared_build(spark, folder, "reconciled-index", schema="measure")
    return J.reconcile(_t(spark, folder, "stat_records"), _schema(spark, folder, "measure"), t)


def export_index_delta(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between a build of the batches up to 25 and one of those from 15 on."""
    stat = _t(spark, folder, "stat_records")
    _, old = _declared_build(spark, folder, "delta-old", stat.filter(F.col("batch_seq") <= 25))
    _, new = _declared_build(spark, folder, "delta-new", stat.filter(F.col("batch_seq") >= 15))
    return J.export_delta(old.docs, new.docs, "doc_id", work_path(spark, "delta"))


def upsert_index_batch(spark: SparkSession, folder: str, cutoff: int = 20) -> DataFrame:
    stat = _t(spark, folder, "stat_records")
    specs = _schema(spark, folder, "raw")
    base, _ = _declared_build(spark, folder, "upsert-base", stat.filter(F.col("batch_seq") <= cutoff))
    batch, _ = J.declared_documents(stat.filter(F.col("batch_seq") > cutoff), specs, "batch_seq")
    out = work_path(spark, "upserted-index")
    t = J.upsert_batch(spark, base, batch, specs, "doc_id", out)
    return t.docs.select("doc_id", "raw_data", C.VERSION, F.col("shard").cast("int"))


def verify_index(spark: SparkSession, folder: str) -> DataFrame:
    path, _ = _declared_build(spark, folder, "verified-index")
    return IS.verify_index(spark, path, "doc_id", 100)


# ----------------------------------------------------------------------------- reference SQL
#
# DuckDB SQL that states the result of some of the jobs above exactly, over the same tables
# registered as views under their names.  The tests compare each job with its SQL.

# Word tokens for DuckDB (the Spark jobs' pattern, its quote doubled for a SQL string literal).
_P = r"[\p{L}\p{M}\p{N}_]+(?:[.''’][\p{L}\p{M}\p{N}_]+)*"
_CORPUS = """corpus AS (
  SELECT * FROM annotations WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)"""

SHARD_DOCUMENTS_SQL = """
SELECT doc_id, CAST((('0x' || substr(md5(doc_id), 1, 8))::BIGINT) % 100 AS INTEGER) AS shard
FROM stat_records WHERE doc_id IS NOT NULL
"""

READ_SOURCE_SQL = "SELECT * FROM stat_records"

STAMP_VERSION_SQL = "SELECT gene_id, CAST(7 AS BIGINT) AS _version_ FROM gene_profiles"

PROJECT_DECLARED_SQL = "SELECT doc_id, raw_data, CAST(NULL AS BIGINT) AS _version_ FROM stat_records"

COERCE_NUMERIC_SQL = r"""
SELECT doc_id, data_point AS raw,
  CASE WHEN regexp_full_match(trim(data_point, ' '), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN')
       THEN TRY_CAST(trim(data_point, ' ') AS DOUBLE) END AS value
FROM stat_records
"""

LIMIT_ROWS_SQL = """
SELECT doc_id, raw_data, batch_seq, loaded_at FROM stat_records
ORDER BY loaded_at NULLS FIRST, doc_id NULLS FIRST, raw_data NULLS FIRST LIMIT 50
"""

TOKENIZE_STANDARD_SQL = f"""
SELECT id, 0 AS value_idx, CAST(pos AS INTEGER) AS pos, term FROM (
  SELECT id, unnest(a) AS term, unnest(range(len(a))) AS pos
  FROM (SELECT id, regexp_extract_all(body_txt_en, '{_P}') AS a FROM annotations WHERE body_txt_en IS NOT NULL))
"""

_MAIN_TOKENS = f"""{_CORPUS},
toks AS (
  SELECT id, field, lower(t) AS term, CAST(pos AS INTEGER) AS pos FROM (
    SELECT id, field, unnest(a) AS t, unnest(range(len(a))) AS pos FROM (
      SELECT id, 'body_txt_en' AS field, regexp_extract_all(body_txt_en, '{_P}') AS a FROM corpus WHERE body_txt_en IS NOT NULL
      UNION ALL
      SELECT id, 'title_t' AS field, regexp_extract_all(title_t, '{_P}') AS a FROM corpus WHERE title_t IS NOT NULL)))"""

BUILD_POSTINGS_SQL = f"""
WITH {_MAIN_TOKENS}
SELECT field, term, id, CAST(count(*) AS BIGINT) AS tf, list_sort(list(pos)) AS positions
FROM toks GROUP BY field, term, id
"""

TERM_STATS_SQL = f"""
WITH {_MAIN_TOKENS},
post AS (SELECT field, term, id, count(*) AS tf FROM toks GROUP BY field, term, id)
SELECT field, term, CAST(count(*) AS BIGINT) AS df, CAST(sum(tf) AS BIGINT) AS ttf FROM post GROUP BY field, term
"""

FIELD_STATS_SQL = f"""
WITH {_MAIN_TOKENS},
lengths AS (SELECT field, id, CAST(count(DISTINCT pos) AS BIGINT) AS dl FROM toks GROUP BY field, id),
totals AS (SELECT field, CAST(count(*) AS BIGINT) AS n_docs, avg(dl) AS avgdl FROM lengths GROUP BY field)
SELECT l.field, l.id, l.dl, t.n_docs, t.avgdl FROM lengths l JOIN totals t USING (field)
"""

_TEXT_COLUMNS = (
    "gene_acc_s, title_t, body_txt_en, body_txt_de, body_txt_fr, body_txt_es, body_txt_th, body_txt_cjk, "
    "note_txt_en_split, term_txt_rev, flag_b, seen_dt, site_p, grid_point, price_c, path_descendent_path, "
    "contact, label_s_lower, code_s_ns, ignored_note, attr_size_i"
)

def _bm25_sql(allowed: str = "") -> str:
    """BM25 top-k per request over the whole corpus; ``allowed`` optionally restricts the hits
    (a condition on the corpus row) without changing the statistics."""
    hit_filter = f"WHERE t.id IN (SELECT id FROM corpus WHERE {allowed})" if allowed else ""
    return f"""
WITH {_CORPUS},
req AS (SELECT query_id, field, text, k FROM search_requests WHERE kind = 'bm25'),
vals AS (UNPIVOT (SELECT id, {_TEXT_COLUMNS} FROM corpus) ON {_TEXT_COLUMNS} INTO NAME field VALUE v),
toks AS (
  SELECT id, field, lower(t) AS term, pos FROM (
    SELECT id, field, unnest(a) AS t, unnest(range(len(a))) AS pos
    FROM (SELECT id, field, regexp_extract_all(v, '{_P}') AS a FROM vals WHERE v IS NOT NULL))),
lengths AS (SELECT field, id, count(DISTINCT pos) AS dl FROM toks GROUP BY field, id),
totals AS (SELECT field, count(*) AS n_docs, avg(dl) AS avgdl FROM lengths GROUP BY field),
tfs AS (SELECT field, term, id, count(*) AS tf FROM toks GROUP BY field, term, id),
dfs AS (SELECT field, term, count(*) AS df FROM tfs GROUP BY field, term),
qt AS (SELECT query_id, field, lower(unnest(regexp_extract_all(text, '{_P}'))) AS term FROM req WHERE text IS NOT NULL),
qtf AS (SELECT query_id, field, term, count(*) AS qtf FROM qt GROUP BY query_id, field, term),
scores AS (
  SELECT q.query_id, t.id,
    round(sum(q.qtf * ln(1 + (o.n_docs - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2
              / (t.tf + 1.2 * (0.25 + 0.75 * l.dl / o.avgdl))), 6) AS score
  FROM qtf q JOIN tfs t USING (field, term) JOIN dfs d USING (field, term)
  JOIN totals o USING (field) JOIN lengths l ON l.field = t.field AND l.id = t.id
  {hit_filter}
  GROUP BY q.query_id, t.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank FROM scores)
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.id, r.score
FROM ranked r JOIN req USING (query_id) WHERE r.rank <= coalesce(req.k, 10)
"""


RANK_BM25_SQL = _bm25_sql()

STEM_PLURAL_SQL = f"""
WITH terms AS (
  SELECT DISTINCT lower(unnest(regexp_extract_all(body_txt_en, '{_P}'))) AS term FROM annotations WHERE body_txt_en IS NOT NULL)
SELECT term, CASE
  WHEN length(term) < 3 OR NOT suffix(term, 's') OR suffix(term, 'us') OR suffix(term, 'ss') THEN term
  WHEN length(term) > 3 AND suffix(term, 'ies') AND substring(term, length(term) - 3, 1) NOT IN ('a', 'e')
    THEN substring(term, 1, length(term) - 3) || 'y'
  WHEN suffix(term, 'ies') OR suffix(term, 'aes') OR suffix(term, 'oes') OR suffix(term, 'ees') THEN term
  ELSE substring(term, 1, length(term) - 1) END AS stem
FROM terms
"""

GET_BY_KEY_SQL = f"""
WITH {_CORPUS}
SELECT r.query_id, c.id, c.title_t, c.gene_acc_s, c.body_txt_en
FROM search_requests r JOIN corpus c ON c.id = r.text WHERE r.kind = 'key'
"""

SORT_RANDOM_SQL = f"""
WITH {_CORPUS}
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || id), id) AS INTEGER) AS rank, id
FROM corpus ORDER BY md5('42:' || id), id LIMIT 100
"""

MATCH_ALL_SQL = f"""
WITH {_CORPUS}
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, title_t, gene_acc_s, 1.0::DOUBLE AS score
FROM corpus ORDER BY id LIMIT 10
"""

FACET_COUNTS_SQL = f"""
WITH {_CORPUS},
pairs AS (
  SELECT DISTINCT id, 'tags_ss' AS field, unnest(tags_ss) AS value FROM corpus
  UNION ALL
  SELECT id, 'gene_acc_s' AS field, gene_acc_s AS value FROM corpus),
counts AS (SELECT field, value, CAST(count(DISTINCT id) AS BIGINT) AS n FROM pairs WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, value, n, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS INTEGER) AS rank FROM counts
"""

COERCE_BOOLEAN_BINARY_SQL = """
SELECT id, CASE WHEN flag_b IS NULL THEN NULL ELSE substring(flag_b, 1, 1) IN ('1', 't', 'T') END AS flag,
  to_base64(blob) AS blob_b64
FROM annotations
"""

# Tokens of every annotations text column of the corpus, as the searches see them.
_FIELD_TOKENS = f"""{_CORPUS},
vals AS (UNPIVOT (SELECT id, {_TEXT_COLUMNS} FROM corpus) ON {_TEXT_COLUMNS} INTO NAME field VALUE v),
toks AS (
  SELECT id, field, lower(t) AS term, pos FROM (
    SELECT id, field, unnest(a) AS t, unnest(range(len(a))) AS pos
    FROM (SELECT id, field, regexp_extract_all(v, '{_P}') AS a FROM vals WHERE v IS NOT NULL)))"""


def _words_sql(c: str) -> str:
    return f"list_distinct(list_transform(coalesce({c}, []::VARCHAR[]), lambda w: lower(w)))"


MATCH_TERMS_SQL = f"""
WITH {_FIELD_TOKENS},
req AS (
  SELECT query_id, field, upper(coalesce(op, 'OR')) AS op,
    {_words_sql('must')} AS must, {_words_sql('should')} AS should, {_words_sql('must_not')} AS must_not
  FROM search_requests WHERE kind = 'terms'),
docs AS (SELECT field, id, list(DISTINCT term) AS terms FROM toks GROUP BY field, id)
SELECT r.query_id, d.id FROM req r JOIN docs d USING (field)
WHERE (len(r.must) > 0 OR len(r.should) > 0)
  AND list_has_all(d.terms, r.must)
  AND NOT list_has_any(d.terms, r.must_not)
  AND CASE WHEN r.op = 'AND' THEN list_has_all(d.terms, r.should)
           ELSE len(r.must) > 0 OR list_has_any(d.terms, r.should) END
"""

MATCH_PHRASE_SQL = f"""
WITH {_FIELD_TOKENS},
req AS (
  SELECT query_id, field, regexp_extract_all(text, '{_P}') AS a
  FROM search_requests WHERE kind = 'phrase' AND text IS NOT NULL),
qt AS (SELECT query_id, field, lower(unnest(a)) AS term, unnest(range(len(a))) AS rel, len(a) AS n FROM req),
starts AS (
  SELECT q.query_id, t.id, t.pos - q.rel AS p, any_value(q.n) AS n, count(*) AS hits
  FROM qt q JOIN toks t ON t.field = q.field AND t.term = q.term
  GROUP BY q.query_id, t.id, t.pos - q.rel)
SELECT query_id, id, count(*) AS n_matches FROM starts WHERE hits = n GROUP BY query_id, id
"""


def _path_prefixes_sql(v: str) -> str:
    """DuckDB form of the path prefixes: every cut before a '/' past the first character, then
    the whole value unless it ends in '/'; a lone '/' stays itself."""
    terms = (
        f"list_concat(list_transform(list_filter(range(2, length({v}) + 1), lambda i: substring({v}, i, 1) = '/'),"
        f" lambda i: substring({v}, 1, i - 1)), CASE WHEN suffix({v}, '/') THEN []::VARCHAR[] ELSE [{v}] END)"
    )
    return f"CASE WHEN len({terms}) = 0 AND length({v}) > 0 THEN [{v}] ELSE {terms} END"


EXPAND_PATHS_SQL = f"""
SELECT id, CAST(pos AS INTEGER) AS pos, term FROM (
  SELECT id, unnest(a) AS term, unnest(range(len(a))) AS pos
  FROM (SELECT id, {_path_prefixes_sql('path_descendent_path')} AS a FROM annotations WHERE path_descendent_path IS NOT NULL))
"""

MATCH_PATH_BELOW_SQL = f"""
WITH {_CORPUS}
SELECT DISTINCT r.query_id, c.id FROM search_requests r JOIN corpus c
  ON list_contains({_path_prefixes_sql('c.path_descendent_path')}, r.text)
WHERE r.kind = 'path_below' AND r.field = 'path_descendent_path'
"""

MATCH_PATH_ABOVE_SQL = f"""
WITH {_CORPUS}
SELECT DISTINCT r.query_id, c.id FROM search_requests r JOIN corpus c
  ON list_contains({_path_prefixes_sql('r.text')}, c.path_descendent_path)
WHERE r.kind = 'path_above' AND r.field = 'path_descendent_path'
"""

# Numeric text: trimmed of spaces, then the accepted number forms.
_NUMBER_FORMS = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN"


def _num_sql(x: str, to: str = "DOUBLE") -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{_NUMBER_FORMS}') THEN TRY_CAST(trim({x}, ' ') AS {to}) END)"


def _int_sql(x: str) -> str:
    d = _num_sql(x)
    return f"(CASE WHEN {d} = floor({d}) AND {d} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({d} AS INTEGER) END)"


def _long_sql(x: str) -> str:
    d = _num_sql(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?\\d+') THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END,"
        f" CASE WHEN {d} = floor({d}) AND {d} BETWEEN -9007199254740992 AND 9007199254740992 THEN CAST({d} AS BIGINT) END)"
    )


def _instant_sql(x: str) -> str:
    """Date or date-time text as a UTC instant truncated to milliseconds; other text null."""
    pattern = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"
    text = (
        f"CASE WHEN length({x}) = 10 THEN {x} || 'T00:00:00Z' "
        f"WHEN regexp_matches({x}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {x} ELSE {x} || 'Z' END"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{pattern}') "
        f"THEN date_trunc('millisecond', TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


FILTER_RANGE_SQL = f"""
WITH {_CORPUS},
vals AS (
  SELECT id, 'size_i' AS field, CAST(size_i AS DOUBLE) AS v, NULL::TIMESTAMP AS t FROM corpus
  UNION ALL SELECT id, 'weight_d', weight_d, NULL FROM corpus
  UNION ALL SELECT id, 'score_f', CAST(score_f AS DOUBLE), NULL FROM corpus
  UNION ALL SELECT id, 'count_l', CAST(count_l AS DOUBLE), NULL FROM corpus
  UNION ALL SELECT id, 'sizes_is', CAST(unnest(sizes_is) AS DOUBLE), NULL FROM corpus
  UNION ALL SELECT id, 'seen_dt', NULL, {_instant_sql('seen_dt')} FROM corpus),
req AS (
  SELECT request_id, field, lo, hi, lo_inclusive, hi_inclusive,
    CASE field WHEN 'size_i' THEN {_int_sql('lo')} WHEN 'sizes_is' THEN {_int_sql('lo')}
      WHEN 'count_l' THEN {_long_sql('lo')} WHEN 'score_f' THEN CAST({_num_sql('lo', 'FLOAT')} AS DOUBLE)
      ELSE {_num_sql('lo')} END AS lo_v,
    CASE field WHEN 'size_i' THEN {_int_sql('hi')} WHEN 'sizes_is' THEN {_int_sql('hi')}
      WHEN 'count_l' THEN {_long_sql('hi')} WHEN 'score_f' THEN CAST({_num_sql('hi', 'FLOAT')} AS DOUBLE)
      ELSE {_num_sql('hi')} END AS hi_v,
    {_instant_sql('lo')} AS lo_t, {_instant_sql('hi')} AS hi_t
  FROM range_requests
  WHERE field IN ('size_i', 'weight_d', 'score_f', 'count_l', 'sizes_is', 'seen_dt')),
ok AS (
  SELECT * FROM req WHERE
    CASE WHEN field = 'seen_dt' THEN (lo IS NULL OR lo_t IS NOT NULL) AND (hi IS NULL OR hi_t IS NOT NULL)
         ELSE (lo IS NULL OR lo_v IS NOT NULL) AND (hi IS NULL OR hi_v IS NOT NULL) END)
SELECT DISTINCT r.request_id, d.id FROM ok r JOIN vals d USING (field)
WHERE CASE WHEN r.field = 'seen_dt' THEN d.t IS NOT NULL
        AND (r.lo IS NULL OR CASE WHEN r.lo_inclusive THEN d.t >= r.lo_t ELSE d.t > r.lo_t END)
        AND (r.hi IS NULL OR CASE WHEN r.hi_inclusive THEN d.t <= r.hi_t ELSE d.t < r.hi_t END)
      ELSE d.v IS NOT NULL AND NOT isnan(d.v)
        AND (r.lo IS NULL OR CASE WHEN r.lo_inclusive THEN d.v >= r.lo_v ELSE d.v > r.lo_v END)
        AND (r.hi IS NULL OR CASE WHEN r.hi_inclusive THEN d.v <= r.hi_v ELSE d.v < r.hi_v END) END
"""

POINT_RANGE_SQL = f"""
WITH {_CORPUS},
pts AS (
  SELECT id, {_num_sql("split_part(grid_point, ',', 1)")} AS x, {_num_sql("split_part(grid_point, ',', 2)")} AS y
  FROM corpus WHERE len(string_split(grid_point, ',')) = 2)
SELECT DISTINCT r.request_id, p.id FROM area_requests r JOIN pts p
  ON p.x BETWEEN r.west AND r.east AND p.y BETWEEN r.south AND r.north
WHERE r.kind = 'planar_box' AND r.field = 'grid_point' AND NOT isnan(p.x) AND NOT isnan(p.y)
"""

GEO_DISTANCE_SQL = f"""
WITH {_CORPUS},
raw AS (
  SELECT id, 'site_p' AS field, site_p AS p FROM corpus
  UNION ALL SELECT id, 'sites_ps', unnest(sites_ps) FROM corpus),
pts AS (
  SELECT id, field, {_num_sql("split_part(p, ',', 1)")} AS lat, {_num_sql("split_part(p, ',', 2)")} AS lon
  FROM raw WHERE p IS NOT NULL AND len(string_split(p, ',')) = 2),
valid AS (SELECT * FROM pts WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
dist AS (
  SELECT r.request_id, v.id, r.radius_km,
    {2 * 6371.0088} * asin(least(1.0, sqrt(
      pow(sin((radians(v.lat) - radians(r.lat)) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(v.lat)) * pow(sin((radians(v.lon) - radians(r.lon)) / 2), 2)))) AS km
  FROM area_requests r JOIN valid v ON v.field = r.field
  WHERE r.kind = 'radius' AND r.radius_km IS NOT NULL AND r.lat IS NOT NULL AND r.lon IS NOT NULL)
SELECT request_id, id, min(km) AS km FROM dist WHERE km <= radius_km GROUP BY request_id, id
"""

CONVERT_CURRENCY_SQL = f"""
WITH money AS (
  SELECT id, price_c AS raw,
    CASE WHEN strpos(price_c, ',') > 0 THEN split_part(price_c, ',', 1) ELSE price_c END AS amount_text,
    CASE WHEN strpos(price_c, ',') > 0 THEN upper(trim(string_split(price_c, ',')[-1])) ELSE 'USD' END AS code
  FROM annotations),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(amount_text, ' '), '[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)')
    THEN TRY_CAST(trim(amount_text, ' ') AS DECIMAL(24, 8)) END AS amount
  FROM money)
SELECT p.id, p.raw,
  CAST(round(CASE WHEN p.amount IS NULL OR p.code = '' THEN NULL
    WHEN p.code = 'EUR' THEN p.amount
    WHEN d.rate IS NOT NULL THEN p.amount * d.rate
    WHEN i.rate IS NOT NULL THEN p.amount / i.rate END, 4) AS DECIMAL(18, 4)) AS amount,
  'EUR' AS code
FROM parsed p
LEFT JOIN exchange_rates d ON d.from_code = p.code AND d.to_code = 'EUR'
LEFT JOIN exchange_rates i ON i.from_code = 'EUR' AND i.to_code = p.code
"""

# White-space tokens for DuckDB: runs of characters other than spaces, tabs, line breaks and
# Unicode separators.
_WS = r"[^ \t\n\x{0B}\f\r\x{85}\p{Z}]+"


def _unnest_tokens_sql(source: str, keys: str, array: str) -> str:
    """Rows of ``keys, pos, term`` for the items of ``array`` computed over ``source``."""
    return f"SELECT {keys}, unnest(a) AS term, CAST(unnest(range(len(a))) AS INTEGER) AS pos FROM (SELECT {keys}, {array} AS a FROM {source})"


TOKENIZE_WHITESPACE_SQL = f"""
SELECT id, 0::INTEGER AS value_idx, pos, term FROM (
  {_unnest_tokens_sql("annotations WHERE note_txt_en_split IS NOT NULL", "id", f"regexp_extract_all(note_txt_en_split, '{_WS}')")})
"""

TOKENIZE_KEYWORD_SQL = f"""
SELECT id, 'tags_ss' AS field, pos AS value_idx, 0::INTEGER AS pos, term FROM (
  {_unnest_tokens_sql("annotations", "id", "list_filter(tags_ss, lambda x: x IS NOT NULL)")})
UNION ALL
SELECT id, 'gene_acc_s', 0::INTEGER, 0::INTEGER, gene_acc_s FROM annotations WHERE gene_acc_s IS NOT NULL
"""

EDGE_NGRAMS_SQL = f"""
WITH words AS (
  SELECT id, pos, lower(term) AS term FROM (
    {_unnest_tokens_sql("annotations WHERE title_t IS NOT NULL", "id", f"regexp_extract_all(title_t, '{_WS}')")}))
SELECT id, pos, substring(term, 1, L) AS term FROM (
  SELECT id, pos, term, unnest(range(1, least(length(term), 100) + 1)) AS L FROM words WHERE length(term) >= 1)
"""

REMOVE_STOPWORDS_SQL = f"""
WITH toks AS (
  SELECT id, pos, lower(term) AS term FROM (
    {_unnest_tokens_sql("annotations WHERE body_txt_en IS NOT NULL", "id", f"regexp_extract_all(body_txt_en, '{_P}')")})),
stop AS (SELECT DISTINCT lower(word) AS w FROM word_lists WHERE list_name = 'stop_en')
SELECT id, pos, term FROM toks t WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.w = t.term)
"""


def _compact_sql(a: str) -> str:
    kept = f"list_filter({a}, lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({kept}) > 0 THEN {kept} END"


COMPACT_MULTIVALUED_SQL = f"""
SELECT gene_id, {_compact_sql('synonyms')} AS synonyms, {_compact_sql('screen_scores')} AS screen_scores FROM gene_profiles
"""

COERCE_NUMERIC_ARRAYS_SQL = f"""
SELECT doc_id, {_compact_sql(f"list_transform(series, lambda x: {_num_sql('x')})")} AS "values" FROM stat_records
"""

NORMALIZE_DATES_SQL = f"""
SELECT 'stat_records' AS source, doc_id AS row_key, observed_at AS raw, {_instant_sql('observed_at')} AS ts FROM stat_records
UNION ALL
SELECT 'annotations', id, seen_dt, {_instant_sql('seen_dt')} FROM annotations
"""

SORT_MISSING_LAST_SQL = f"""
WITH {_CORPUS},
v AS (SELECT id, lower(label_s_lower) AS value FROM corpus),
asc_order AS (SELECT 'asc' AS direction, row_number() OVER (ORDER BY value ASC NULLS LAST, id) AS r, id, value FROM v),
desc_order AS (SELECT 'desc' AS direction, row_number() OVER (ORDER BY value DESC NULLS LAST, id) AS r, id, value FROM v)
SELECT direction, CAST(r AS INTEGER) AS rank, id, value FROM (SELECT * FROM asc_order UNION ALL SELECT * FROM desc_order)
WHERE r <= 20
"""

SUGGEST_PREFIX_SQL = f"""
WITH {_CORPUS},
req AS (
  SELECT query_id, lower(trim(text)) AS p, coalesce(k, 10) AS k FROM search_requests
  WHERE kind = 'prefix' AND field = 'title_t' AND text IS NOT NULL AND trim(text) <> ''),
words AS (SELECT id, lower(unnest(regexp_extract_all(title_t, '{_WS}'))) AS w FROM corpus WHERE title_t IS NOT NULL),
hits AS (
  SELECT r.query_id, r.k, w.id, count(*) AS n_words FROM req r JOIN words w
    ON starts_with(w.w, r.p) AND length(r.p) <= 100
  GROUP BY r.query_id, r.k, w.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY n_words DESC, id) AS r FROM hits)
SELECT query_id, CAST(r AS INTEGER) AS rank, id, n_words FROM ranked WHERE r <= k
"""

NEAREST_SITES_SQL = f"""
WITH hits AS ({GEO_DISTANCE_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY km, id) AS r FROM hits)
SELECT request_id, CAST(r AS INTEGER) AS rank, id, km FROM ranked WHERE r <= 10
"""

GEO_GRID_JOIN_SQL = f"""
WITH {_CORPUS},
pts AS (
  SELECT id, {_num_sql("split_part(site_p, ',', 1)")} AS lat, {_num_sql("split_part(site_p, ',', 2)")} AS lon
  FROM corpus WHERE site_p IS NOT NULL AND len(string_split(site_p, ',')) = 2),
valid AS (SELECT * FROM pts WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT DISTINCT r.request_id, p.id FROM area_requests r JOIN valid p
  ON p.lat BETWEEN r.south AND r.north
  AND CASE WHEN r.west <= r.east THEN p.lon BETWEEN r.west AND r.east ELSE p.lon >= r.west OR p.lon <= r.east END
WHERE r.kind = 'box' AND r.field = 'site_p'
  AND r.south IS NOT NULL AND r.north IS NOT NULL AND r.west IS NOT NULL AND r.east IS NOT NULL
"""

PRICE_RANGE_SEARCH_SQL = f"""
WITH {_CORPUS},
money AS (
  SELECT id,
    CASE WHEN strpos(price_c, ',') > 0 THEN split_part(price_c, ',', 1) ELSE price_c END AS amount_text,
    CASE WHEN strpos(price_c, ',') > 0 THEN upper(trim(string_split(price_c, ',')[-1])) ELSE 'USD' END AS code
  FROM corpus WHERE price_c IS NOT NULL),
parsed AS (
  SELECT id, code, CASE WHEN regexp_full_match(trim(amount_text, ' '), '[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)')
    THEN TRY_CAST(trim(amount_text, ' ') AS DECIMAL(24, 8)) END AS amount
  FROM money WHERE code <> ''),
rates AS (SELECT upper(trim(from_code)) AS f, upper(trim(to_code)) AS t, CAST(rate AS DECIMAL(18, 6)) AS rate FROM exchange_rates),
req AS (
  SELECT request_id, coalesce(upper(trim(currency)), 'USD') AS target, lo, hi, lo_inclusive, hi_inclusive,
    TRY_CAST(trim(lo) AS DECIMAL(24, 8)) AS lo_v, TRY_CAST(trim(hi) AS DECIMAL(24, 8)) AS hi_v
  FROM range_requests WHERE field = 'price_c'),
pairs AS (SELECT f AS code, t AS target FROM rates UNION SELECT t, f FROM rates),
per_target AS (
  SELECT id, code AS target, CAST(round(amount, 4) AS DECIMAL(18, 4)) AS amount FROM parsed
  UNION ALL
  SELECT p.id, x.target, CAST(round(CASE WHEN d.rate IS NOT NULL THEN p.amount * d.rate ELSE p.amount / i.rate END, 4)
    AS DECIMAL(18, 4))
  FROM parsed p JOIN pairs x ON x.code = p.code AND x.target <> p.code
  LEFT JOIN rates d ON d.f = p.code AND d.t = x.target
  LEFT JOIN rates i ON i.f = x.target AND i.t = p.code),
conv AS (
  SELECT r.request_id, c.id, r.lo, r.hi, r.lo_v, r.hi_v, r.lo_inclusive, r.hi_inclusive, c.amount
  FROM req r JOIN per_target c ON c.target = r.target),
hits AS (
  SELECT * FROM conv WHERE amount IS NOT NULL
    AND (lo IS NULL OR CASE WHEN lo_inclusive THEN amount >= lo_v ELSE amount > lo_v END)
    AND (hi IS NULL OR CASE WHEN hi_inclusive THEN amount <= hi_v ELSE amount < hi_v END)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY amount, id) AS r FROM hits)
SELECT request_id, CAST(r AS INTEGER) AS rank, id, amount FROM ranked WHERE r <= 10
"""

FILTERED_RANKED_SEARCH_SQL = _bm25_sql(
    f"{_instant_sql('seen_dt')} >= TIMESTAMP '2020-01-01 00:00:00' AND {_instant_sql('seen_dt')} < TIMESTAMP '2023-01-01 00:00:00'"
)

SEARCH_WITH_FACETS_SQL = f"""
WITH hits AS ({RANK_BM25_SQL}),
{_CORPUS},
tags AS (SELECT DISTINCT h.query_id, h.id, unnest(c.tags_ss) AS value FROM hits h JOIN corpus c ON c.id = h.id),
counts AS (SELECT query_id, value, count(*) AS n FROM tags WHERE value IS NOT NULL GROUP BY query_id, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY n DESC, value) AS r FROM counts)
SELECT query_id, value, n, CAST(r AS INTEGER) AS rank FROM ranked WHERE r <= 10
"""

# Input rows numbered, so rows that repeat an id (or have none) stay apart.
_NUMBERED_ROWS = "SELECT row_number() OVER () AS rk, * FROM annotations"

WORD_SHINGLES_SQL = f"""
WITH toks AS (
  SELECT rk, id, unnest(a) AS t, unnest(range(len(a))) AS pos FROM (
    SELECT rk, id, regexp_extract_all(body_txt_en, '{_P}') AS a FROM ({_NUMBERED_ROWS}) WHERE body_txt_en IS NOT NULL)),
kept AS (
  SELECT rk, id, pos, CASE WHEN length(t) BETWEEN 2 AND 18 AND regexp_matches(lower(t), '[a-z]') THEN lower(t) END AS w
  FROM toks),
runs AS (
  SELECT id, pos, w, lead(w, 1) OVER (PARTITION BY rk ORDER BY pos) AS w1, lead(w, 2) OVER (PARTITION BY rk ORDER BY pos) AS w2
  FROM kept)
SELECT id, CAST(pos AS INTEGER) AS pos, w || ' ' || w1 || ' ' || w2 AS term FROM runs
WHERE w IS NOT NULL AND w1 IS NOT NULL AND w2 IS NOT NULL
"""

OFFSET_POSITIONS_SQL = f"""
WITH items AS (SELECT rk, id, list_filter(tags_ss, lambda x: x IS NOT NULL) AS it FROM ({_NUMBERED_ROWS})),
each AS (SELECT rk, id, unnest(it) AS v, unnest(range(len(it))) AS k FROM items),
tk AS (SELECT rk, id, k, regexp_extract_all(v, '{_P}') AS a FROM each),
based AS (
  SELECT *, coalesce(sum(len(a) + 100) OVER (PARTITION BY rk ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM tk)
SELECT id, CAST(k AS INTEGER) AS value_idx, CAST(base + j AS INTEGER) AS pos, t AS term FROM (
  SELECT id, k, base, unnest(a) AS t, unnest(range(len(a))) AS j FROM based)
"""

CLEAN_TOKENS_SQL = f"""
SELECT id, pos, term FROM (
  SELECT id, pos, trim(regexp_replace(lower(term), '[^a-z]', '', 'g')) AS term FROM (
    {_unnest_tokens_sql("annotations WHERE note_txt_en_split IS NOT NULL", "id", f"regexp_extract_all(note_txt_en_split, '{_WS}')")}))
WHERE length(term) BETWEEN 2 AND 18
"""

FOLD_CASE_SQL = f"""
SELECT id, pos, term, lower(term) AS folded FROM (
  {_unnest_tokens_sql("annotations WHERE body_txt_en IS NOT NULL", "id", f"regexp_extract_all(body_txt_en, '{_P}')")})
"""

# The wildcard pattern as a LIKE pattern with '\' as escape: '\', '%' and '_' are escaped,
# then '*' becomes '%' and '?' becomes '_'.
_LIKE_PATTERN = r"""replace(replace(replace(replace(replace(lower(text), '\', '\\'), '%', '\%'), '_', '\_'), '*', '%'), '?', '_')"""

MATCH_WILDCARD_SQL = f"""
WITH {_FIELD_TOKENS},
req AS (SELECT query_id, field, {_LIKE_PATTERN} AS pat FROM search_requests WHERE kind = 'wildcard' AND text IS NOT NULL),
terms AS (SELECT DISTINCT id, field, term FROM toks)
SELECT r.query_id, d.id, count(*) AS n_terms FROM req r JOIN terms d ON d.field = r.field AND d.term LIKE r.pat ESCAPE '\\'
GROUP BY r.query_id, d.id
"""

RANK_MULTI_FIELD_SQL = f"""
WITH {_CORPUS},
req AS (SELECT query_id, text, k FROM search_requests WHERE kind = 'bm25'),
vals AS (UNPIVOT (SELECT id, title_t, body_txt_en FROM corpus) ON title_t, body_txt_en INTO NAME field VALUE v),
toks AS (
  SELECT id, field, lower(t) AS term, pos FROM (
    SELECT id, field, unnest(a) AS t, unnest(range(len(a))) AS pos
    FROM (SELECT id, field, regexp_extract_all(v, '{_P}') AS a FROM vals WHERE v IS NOT NULL))),
lengths AS (SELECT field, id, count(DISTINCT pos) AS dl FROM toks GROUP BY field, id),
totals AS (SELECT field, count(*) AS n_docs, avg(dl) AS avgdl FROM lengths GROUP BY field),
tfs AS (SELECT field, term, id, count(*) AS tf FROM toks GROUP BY field, term, id),
dfs AS (SELECT field, term, count(*) AS df FROM tfs GROUP BY field, term),
boosts AS (SELECT 'title_t' AS field, 2.0 AS boost UNION ALL SELECT 'body_txt_en', 1.0),
qt AS (SELECT query_id, lower(unnest(regexp_extract_all(text, '{_P}'))) AS term FROM req WHERE text IS NOT NULL),
qtf AS (SELECT query_id, term, count(*) AS qtf FROM qt GROUP BY query_id, term),
per_field AS (
  SELECT q.query_id, q.term, q.qtf, t.id,
    b.boost * ln(1 + (o.n_docs - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2
      / (t.tf + 1.2 * (0.25 + 0.75 * l.dl / o.avgdl)) AS s
  FROM qtf q JOIN tfs t ON t.term = q.term JOIN dfs d ON d.field = t.field AND d.term = t.term
  JOIN totals o ON o.field = t.field JOIN lengths l ON l.field = t.field AND l.id = t.id
  JOIN boosts b ON b.field = t.field),
per_term AS (SELECT query_id, term, id, max(s) * any_value(qtf) AS s FROM per_field GROUP BY query_id, term, id),
scores AS (SELECT query_id, id, round(sum(s), 6) AS score FROM per_term GROUP BY query_id, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS r FROM scores)
SELECT s.query_id, CAST(s.r AS INTEGER) AS rank, s.id, s.score FROM ranked s JOIN req USING (query_id)
WHERE s.r <= coalesce(req.k, 10)
"""

REPORT_MIN_MATCH_SQL = f"""
WITH {_CORPUS},
words AS (
  SELECT DISTINCT query_id, lower(unnest(regexp_extract_all(text, '{_P}'))) AS term
  FROM search_requests WHERE kind = 'bm25' AND text IS NOT NULL),
holders AS (
  SELECT DISTINCT id, lower(unnest(regexp_extract_all(v, '{_P}'))) AS term
  FROM (SELECT id, title_t AS v FROM corpus UNION ALL SELECT id, body_txt_en FROM corpus) WHERE v IS NOT NULL),
held AS (SELECT query_id, id, count(*) AS n FROM words JOIN holders USING (term) GROUP BY query_id, id),
asked AS (SELECT query_id, unnest(range(1, count(*) + 1)) AS m FROM words GROUP BY query_id)
SELECT a.query_id, CAST(a.m AS INTEGER) AS min_match, count(h.id) AS n_found
FROM asked a LEFT JOIN held h ON h.query_id = a.query_id AND h.n >= a.m GROUP BY a.query_id, a.m
"""

SHARD_MANIFEST_SQL = """
WITH docs AS (SELECT DISTINCT doc_id FROM stat_records WHERE doc_id IS NOT NULL)
SELECT CAST((('0x' || substr(md5(doc_id), 1, 8))::BIGINT) % 100 AS INTEGER) AS shard,
  count(*) AS n_docs, min(doc_id) AS min_id, max(doc_id) AS max_id
FROM docs GROUP BY 1
"""

# Links and e-mail addresses for DuckDB: the library's pattern with white space spelled out.
_URL_OR_EMAIL = r"https?://[^ \t\n\x{0B}\f\r]+|[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"

EXTRACT_EMAILS_URLS_SQL = f"""
WITH vals AS (
  SELECT id, 'contact' AS field, contact AS v FROM annotations WHERE contact IS NOT NULL
  UNION ALL SELECT id, 'body_txt_en', body_txt_en FROM annotations WHERE body_txt_en IS NOT NULL),
found AS (
  SELECT id, field, unnest(a) AS t, unnest(range(len(a))) AS pos
  FROM (SELECT id, field, regexp_extract_all(v, '{_URL_OR_EMAIL}') AS a FROM vals))
SELECT id, field, CAST(pos AS INTEGER) AS pos,
  CASE WHEN regexp_matches(t, '^https?://') THEN 'url' ELSE 'email' END AS kind,
  CASE WHEN regexp_matches(t, '^https?://') THEN regexp_replace(t, '[.,);]+$', '') ELSE t END AS term
FROM found
"""

STRIP_CLITICS_SQL = f"""
WITH arts AS (SELECT DISTINCT lower(word) AS a FROM word_lists WHERE list_name = 'articles_fr'),
fr AS (
  SELECT id, 'body_txt_fr' AS field, pos, term FROM (
    {_unnest_tokens_sql("annotations WHERE body_txt_fr IS NOT NULL", "id", f"regexp_extract_all(body_txt_fr, '{_P}')")})),
en AS (
  SELECT id, 'body_txt_en' AS field, pos, term FROM (
    {_unnest_tokens_sql("annotations WHERE body_txt_en IS NOT NULL", "id", f"regexp_extract_all(body_txt_en, '{_P}')")}))
SELECT id, field, pos,
  CASE WHEN lower(regexp_extract(term, '^([^''’]+)[''’]', 1)) IN (SELECT a FROM arts)
       THEN regexp_replace(term, '^[^''’]+[''’]', '') ELSE term END AS term
FROM fr
UNION ALL
SELECT id, field, pos, regexp_replace(term, '[''’][sS]$', '') FROM en
"""
