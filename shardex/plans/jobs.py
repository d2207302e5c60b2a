"""Whole index builds: read, conform, validate, deduplicate, shard, analyse and write.

Every build writes ``docs`` first and derives postings, terms and lengths from the documents
it wrote, so all tables describe the same surviving versions; ``fields`` goes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.functions.scalars import quoted, row_text, shard_of
from shardex.operators import analysis as A
from shardex.operators.chains import Lists, analyze_corpus
from shardex.operators.conform import (
    KEY,
    _coerce_scalar,
    assign_keys,
    compact_array,
    VERSION,
    FieldSpec,
    TEXT_TYPES,
    conform_declared,
    conform_dynamic,
    conform_inferred,
    dedup_by_key,
    fields_frame,
    key_field,
    limit_rows,
    reject_rows,
    spark_type,
)
from shardex.operators.index_build import build_postings, lengths_from_postings, term_stats
from shardex.session import ensure_checkpoint_dir, session_tz
from shardex.sources.index_store import IndexTables, export_documents, read_index, write_derived, write_documents, write_postings

DEFAULT_SHARDS = 100


def keyword_tokens(docs: DataFrame, specs: list[FieldSpec], key: str) -> DataFrame:
    """Tokens of the indexed untokenized string fields: each whole value is one term."""
    fields = [s.name for s in specs if s.indexed and s.item_type == "string" and s.name in docs.columns]
    values = A.text_values(docs.withColumnRenamed(key, KEY) if key != KEY else docs, [f if f != key else KEY for f in fields])
    values = values.withColumn("field", F.when(F.col("field") == KEY, F.lit(key)).otherwise(F.col("field")))
    tokens = A.tokenize_keyword(values)
    several = any(docs.schema[f].dataType.typeName() == "array" for f in fields)
    return A.offset_values(tokens, [KEY]) if several else tokens


def declared_documents(
    df: DataFrame, specs: list[FieldSpec], order_by: str, limit: int = -1, shards: int = DEFAULT_SHARDS, on_error: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Documents of a declared-schema build and its rejected rows.

    The key's greatest ``order_by`` wins whole and becomes ``_version_``; ``shard`` depends on
    the key text alone.
    """
    spark = df.sparkSession
    key = key_field(specs).name
    if limit > 0:
        # Documents and rejects must come from the same rows, so the small selection is kept.
        ensure_checkpoint_dir(spark)
        df = limit_rows(df, limit).checkpoint()
    conformed = conform_declared(df, specs, session_tz(spark))
    good, rejects = reject_rows(conformed, on_error)
    latest = dedup_by_key(good, key, order_by)
    cols = []
    for s in specs:
        if s.name == VERSION:
            cols.append(F.col(order_by).cast("bigint").alias(VERSION))
        else:
            cols.append(F.col(f"`{s.name}`").alias(s.name))
    docs = latest.select(*cols, shard_of(key, shards).alias("shard"))
    quarantine = rejects.select(F.col(f"`{key}`").alias(key), "errors", "row_text")
    return docs, quarantine


def build_declared(
    df: DataFrame, specs: list[FieldSpec], path: str, order_by: str = "batch_seq", limit: int = -1,
    shards: int = DEFAULT_SHARDS, on_error: str = "quarantine",
) -> IndexTables:
    """Whole declared-schema job; returns the tables read back from ``path``."""
    spark = df.sparkSession
    key = key_field(specs).name
    docs, quarantine = declared_documents(df, specs, order_by, limit, shards, on_error)
    return write_from_docs(spark, docs, specs, key, path, quarantine)


def write_from_docs(spark, docs: DataFrame, specs: list[FieldSpec], key: str, path: str, quarantine: DataFrame | None = None,
                    tokens_of=None) -> IndexTables:
    """Write ``docs``, then analyse the documents as written into the other tables, marker last.

    Deriving postings, terms and lengths from the written documents keeps every table
    consistent with the surviving versions, and the source is read and deduplicated once.
    """
    written = write_documents(docs, path, key)
    tokens = tokens_of(written) if tokens_of else keyword_tokens(written, specs, key)
    # Postings are written first and the statistics read from the written copy, so the analysis
    # chains run once rather than once per derived table.
    postings = write_postings(build_postings(tokens), path)
    tables = IndexTables(
        docs=written, postings=postings, terms=term_stats(postings), lengths=lengths_from_postings(postings),
        fields=fields_frame(spark, specs), key=key, quarantine=quarantine,
    )
    write_derived(tables, path, postings_written=True)
    return read_index(spark, path, key)


def build_inferred(
    df: DataFrame, path: str, key_col: str | None = None, version: int = 1, shards: int = DEFAULT_SHARDS,
    limit: int = -1, typed: bool = True,
) -> IndexTables:
    """Whole inferred-schema job: one field per column typed from ``df.schema``.

    ``key_col`` becomes ``id``; identical repeated rows collapse to one per key.
    """
    spark = df.sparkSession
    docs, specs = inferred_documents(limit_rows(df, limit), key_col, version, shards, typed, session_tz(spark))
    all_specs = [FieldSpec(KEY, "string", True, True, False, True, True)] + [s for s in specs if s.name != KEY] + [
        FieldSpec(VERSION, "plong", True, True, False, False, False)
    ]
    return write_from_docs(spark, docs, all_specs, KEY, path)


def inferred_documents(
    df: DataFrame, key_col: str | None, version: int, shards: int, typed: bool = True, tz: str = "UTC"
) -> tuple[DataFrame, list[FieldSpec]]:
    conformed, specs = conform_inferred(df, typed, tz)
    if key_col and key_col != KEY:
        # A row without a key gets one from its content, so none is lost.
        keyed = assign_keys(conformed, [key_col], "_key")
        conformed = keyed.select(*[F.col("_key").alias(KEY) if c == key_col else quoted(c) for c in conformed.columns])
        specs = [FieldSpec(KEY, s.type, s.indexed, s.stored, s.multi_valued, True, True) if s.name == key_col else s for s in specs]
    elif KEY not in conformed.columns:
        conformed = assign_keys(conformed)
    conformed = conformed.withColumn(KEY, F.col(KEY).cast("string"))
    deduped = conformed.filter(F.col(KEY).isNotNull()).dropDuplicates([KEY])
    docs = deduped.withColumn(VERSION, F.lit(int(version)).cast("bigint")).withColumn("shard", shard_of(KEY, shards))
    return docs, specs


def dynamic_field_types(annotations: DataFrame, field_specs: DataFrame) -> list[tuple[str, str, bool, bool]]:
    """(column, field_type, multi_valued, kept) per column, resolved once on the driver."""
    rows = conform_dynamic(annotations, field_specs).orderBy("col_idx").collect()
    return [(r["column"], r["field_type"], bool(r["multi_valued"]), bool(r["kept"])) for r in rows]


def dynamic_documents(annotations: DataFrame, types: list[tuple[str, str, bool, bool]], shards: int, updated: str = "updated") -> tuple[DataFrame, list[FieldSpec]]:
    """Typed documents of the name-typed build: latest row per key, ignored columns dropped."""
    spark = annotations.sparkSession
    tz = session_tz(spark)
    corpus = dedup_by_key(annotations, KEY, updated)
    cols, specs = [], []
    for column, ftype, multi, kept in types:
        if not kept:
            continue
        src = annotations.schema[column].dataType
        c = F.col(f"`{column}`")
        if ftype in TEXT_TYPES or ftype in ("string", "strings"):
            cols.append(c.alias(column))
            specs.append(FieldSpec(column, ftype, True, True, isinstance(src, T.ArrayType), column == KEY, column == KEY))
            continue
        spec = FieldSpec(column, ftype, True, True, multi)
        item = spec.item_type
        if isinstance(src, T.ArrayType):
            v = compact_array(F.transform(c, lambda x: _coerce_scalar(x, src.elementType, item, tz)[0]))
            if not multi:
                v = F.try_element_at(v, F.lit(1))
        else:
            v, _ = _coerce_scalar(c, src, item, tz)
            if multi:
                v = F.when(v.isNotNull(), F.array(v))
        cols.append(v.cast(spark_type(spec, src)).alias(column))
        specs.append(spec)
    docs = corpus.select(*cols).withColumn("shard", shard_of(KEY, shards))
    return docs, specs


def build_dynamic(
    annotations: DataFrame, field_specs: DataFrame, lists: Lists, path: str, shards: int = DEFAULT_SHARDS
) -> IndexTables:
    """Whole job over name-typed columns: type by pattern, analyse each text field, write."""
    spark = annotations.sparkSession
    types = dynamic_field_types(annotations, field_specs)
    docs, specs = dynamic_documents(annotations, types, shards)
    analysed = {s.name: s.type for s in specs if s.name != KEY and (s.type in TEXT_TYPES or s.type in ("string", "strings")) and s.indexed}

    def tokens_of(written: DataFrame) -> DataFrame:
        return analyze_corpus(written, analysed, lists)

    without_key = annotations.filter(F.col(KEY).isNull()).select(
        F.col(KEY), F.array(F.lit("missing_required")).alias("errors"), row_text(annotations.columns).alias("row_text")
    )
    return write_from_docs(spark, docs, specs, KEY, path, without_key, tokens_of)


GENE_FIELDS = [
    FieldSpec(KEY, "string", True, True, False, True, True), FieldSpec("symbol", "string"), FieldSpec("n_records", "plong"),
    FieldSpec("procedures", "strings", multi_valued=True), FieldSpec("centres", "strings", multi_valued=True), FieldSpec("last_loaded", "pdate"),
    FieldSpec("n_annotations", "plong"), FieldSpec("tags", "strings", multi_valued=True),
]


def gene_documents(genes: DataFrame, records: DataFrame, annotations: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """One document for each gene: what was measured, where and when, and its annotation tags.

    Both large tables are summed by gene before they meet the genes; sets are sorted, and an empty one is null.
    """
    def values(c: str) -> Column:
        found = F.sort_array(F.collect_set(c))
        return F.when(F.size(found) > 0, found)

    measured = records.groupBy(F.col("gene_acc").alias(KEY)).agg(
        F.count_distinct("doc_id").alias("n_records"), values("procedure_code").alias("procedures"), values("centre").alias("centres"),
        F.date_trunc("MILLISECOND", F.max("loaded_at")).alias("last_loaded"),
    )
    tagged = annotations.select(F.col("gene_acc_s").alias(KEY), F.col("id").alias("_note"), F.explode_outer("tags_ss").alias("_tag")).groupBy(KEY).agg(
        F.count_distinct("_note").alias("n_annotations"), values("_tag").alias("tags")
    )
    known = genes.filter(F.col("gene_id").isNotNull()).select(F.col("gene_id").alias(KEY), "symbol").dropDuplicates([KEY])
    return known.join(measured, KEY, "left").join(tagged, KEY, "left").fillna(0, ["n_records", "n_annotations"]).select(
        *[f.name for f in GENE_FIELDS], shard_of(KEY, shards).alias("shard")
    )


def build_genes(genes: DataFrame, records: DataFrame, annotations: DataFrame, path: str, shards: int = DEFAULT_SHARDS) -> IndexTables:
    """Write the gene documents as an index; records of an unknown gene go to its quarantine."""
    unknown = records.filter(F.col("gene_acc").isNotNull()).join(genes.select(F.col("gene_id").alias("gene_acc")), "gene_acc", "left_anti")
    rejected = unknown.select("doc_id", F.array(F.lit("unknown_gene")).alias("errors"), row_text(records.columns).alias("row_text"))
    return write_from_docs(genes.sparkSession, gene_documents(genes, records, annotations, shards), GENE_FIELDS, KEY, path, rejected)


class UnaccountedRows(RuntimeError):
    """Raised when a written index does not hold what its source rows lead to."""


def reconcile(df: DataFrame, specs: list[FieldSpec], built: IndexTables, batch: str = "batch_seq") -> DataFrame:
    """What became of every source row, by load batch: rejected, superseded or indexed.

    The fates follow from the rows alone and are then checked against the written documents and
    quarantine.  A key's newest batch is indexed once; its other rows are superseded.
    """
    conformed = conform_declared(df, specs, session_tz(df.sparkSession))
    rejected = F.size("_errors") > 0
    # One row for each key and batch, so that repeated rows are counted before the keys are compared.
    per_key = conformed.groupBy(quoted(built.key).alias("_key"), F.col(batch).cast("bigint").alias(batch)).agg(
        F.count(F.lit(1)).alias("n_read"), F.count_if(rejected).alias("n_rejected")
    )
    fit = F.col("n_read") > F.col("n_rejected")
    newest = per_key.filter(fit).groupBy("_key").agg(F.max(batch).alias(batch)).groupBy(batch).agg(F.count(F.lit(1)).alias("n_indexed"))
    totals = per_key.groupBy(batch).agg(F.sum("n_read").alias("n_read"), F.sum("n_rejected").alias("n_rejected"))
    fates = totals.join(newest, batch, "left").fillna(0, ["n_indexed"]).select(
        batch, "n_read", "n_rejected", (F.col("n_read") - F.col("n_rejected") - F.col("n_indexed")).alias("n_superseded"), "n_indexed"
    )
    ensure_checkpoint_dir(df.sparkSession)
    fates = fates.checkpoint()
    written = built.docs.groupBy(F.col(VERSION).alias(batch)).agg(F.count(F.lit(1)).alias("_docs"))
    differ = fates.join(written, batch, "full").filter(F.coalesce("n_indexed", F.lit(0)) != F.coalesce("_docs", F.lit(0)))
    n_rejected = fates.agg(F.coalesce(F.sum("n_rejected"), F.lit(0))).first()[0]
    quarantined = built.quarantine.count() if built.quarantine is not None else 0
    if n_rejected != quarantined or not differ.isEmpty():
        raise UnaccountedRows(f"{n_rejected} rows rejected, {quarantined} in quarantine; batches that differ: {differ.count()}")
    return fates


def index_delta(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose document was added, deleted or updated between two builds, with both versions."""
    before, after = (d.select(key, F.col(VERSION).alias(v)) for d, v in ((old, "old_version"), (new, "new_version")))
    action = (
        F.when(F.col("old_version").isNull(), "add").when(F.col("new_version").isNull(), "delete")
        .when(F.col("old_version") != F.col("new_version"), "update")
    )
    return before.join(after, key, "full").withColumn("action", action).filter("action is not null").select(key, "action", "old_version", "new_version")


def export_delta(old: DataFrame, new: DataFrame, key: str, path: str) -> DataFrame:
    """Write what a server that holds the old build must load and delete; return the changes.

    ``<path>/changes`` lists them, ``<path>/documents`` holds added and updated documents as JSON
    lines by shard and ``<path>/deleted`` the keys to delete, one JSON line each.
    """
    index_delta(old, new, key).write.parquet(f"{path}/changes")
    changes = old.sparkSession.read.parquet(f"{path}/changes")
    export_documents(new.join(changes.filter("action <> 'delete'").select(key), key, "left_semi"), f"{path}/documents")
    changes.filter("action = 'delete'").select(key).write.json(f"{path}/deleted")
    return changes


def merge_documents(*docs: DataFrame, key: str) -> DataFrame:
    """Union of builds, the highest ``_version_`` per key winning whole."""
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return dedup_by_key(out, key, VERSION)


def merge_indexes(spark, paths: list[str], specs: list[FieldSpec], key: str, out_path: str) -> IndexTables:
    """Merge several written indexes into a new one; statistics are recomputed, never added."""
    for p in paths:
        if out_path.rstrip("/") == p.rstrip("/"):
            raise ValueError("a merge must write to a new path, never over an input")
    docs = merge_documents(*[read_index(spark, p, key).docs for p in paths], key=key)
    return write_from_docs(spark, docs, specs, key, out_path)


def upsert_batch(spark, index_path: str, batch_docs: DataFrame, specs: list[FieldSpec], key: str, out_path: str) -> IndexTables:
    """Merge a newer batch of documents into an index, written to a new path."""
    if out_path.rstrip("/") == index_path.rstrip("/"):
        raise ValueError("an upsert must write to a new path, never over the index it reads")
    existing = read_index(spark, index_path, key).docs
    docs = merge_documents(existing, batch_docs.select(*existing.columns), key=key)
    return write_from_docs(spark, docs, specs, key, out_path)
