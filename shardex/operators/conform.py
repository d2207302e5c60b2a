"""Conformance: fit input rows to a declared, inferred or name-typed schema.

Each operator is one ``select`` (or a few) over the input, so Catalyst prunes the columns a
schema does not name and the scan reads only what is used.  The schema itself is resolved
once on the driver from ``df.schema`` or from a small field table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.functions.ranking import broadcast_if_small
from shardex.functions.scalars import (
    date_to_utc_midnight,
    double_fits_int,
    double_fits_long,
    flag_from_text,
    instant_ms,
    iso_utc,
    base64_flat,
    ntz_as_utc,
    parse_instant,
    quoted,
    row_text,
    text_to_double,
    text_to_float,
    text_to_int,
    text_to_long,
    is_numeric_text,
)

KEY = "id"
VERSION = "_version_"
SHARD = "shard"

# Index field types that hold analysed text; values are kept as strings in the documents.
TEXT_TYPES = {
    "text_general", "text_general_rev", "text_ws", "lowercase", "text_ngram", "text_shingles",
    "text_email_url", "descendent_path", "ancestor_path", "text_en", "text_en_splitting",
    "text_en_splitting_tight", "text_de", "text_es", "text_fr", "text_cjk", "text_th", "text_fa",
    "text_ar", "text_hi", "text_ca", "text_it", "text_ga", "text_el", "text_tr", "text_nl",
    "text_bg", "text_cz", "text_da", "text_eu", "text_fi", "text_gl", "text_hu", "text_hy",
    "text_id", "text_lv", "text_no", "text_pt", "text_ro", "text_ru", "text_sv",
}

# Scalar index field types and the Spark type that holds them.
SCALAR_SPARK_TYPES = {
    "string": T.StringType(),
    "pint": T.IntegerType(),
    "plong": T.LongType(),
    "pfloat": T.FloatType(),
    "pdouble": T.DoubleType(),
    "pdate": T.TimestampType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "decimal": T.DecimalType(38, 18),  # of other values; decimal columns keep their own type
    "random": T.StringType(),
}
LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
MONEY = T.StructType([T.StructField("amount", T.DecimalType(18, 4)), T.StructField("code", T.StringType())])


@dataclass(frozen=True)
class FieldSpec:
    """One field of an index schema."""

    name: str
    type: str
    indexed: bool = True
    stored: bool = True
    multi_valued: bool = False
    required: bool = False
    is_key: bool = False

    @property
    def item_type(self) -> str:
        """The scalar type of a field; plural names (``pdoubles``) give their item type."""
        t = self.type
        if t.endswith("s") and t[:-1] in SCALAR_SPARK_TYPES | {"location": None}:
            return t[:-1]
        if t == "locations":
            return "location"
        return t


FIELD_COLUMNS = "name string, type string, indexed boolean, stored boolean, multi_valued boolean, required boolean, is_key boolean"


def fields_frame(spark, specs: list[FieldSpec]) -> DataFrame:
    """The ``fields`` table of an index: one row per field."""
    rows = [(s.name, s.type, s.indexed, s.stored, s.multi_valued, s.required, s.is_key) for s in specs]
    return spark.createDataFrame(rows, FIELD_COLUMNS)


def declared_schema(field_specs: DataFrame, schema_name: str, max_fields: int = 10_000) -> list[FieldSpec]:
    """Resolve a declared schema from the field table, in the table's order.

    The field table is configuration, a few rows per schema; it is read once on the driver to
    plan the projection, and refused if it is implausibly large.
    """
    ordered = field_specs.withColumn("_order", F.monotonically_increasing_id())
    rows = (
        ordered.filter(F.col("schema_name") == schema_name)
        .orderBy("_order")
        .limit(max_fields + 1)
        .collect()
    )
    if len(rows) > max_fields:
        raise ValueError(f"schema {schema_name!r} has more than {max_fields} fields")
    seen: dict[str, FieldSpec] = {}
    for r in rows:
        if r["name"] not in seen:
            seen[r["name"]] = FieldSpec(
                r["name"], r["type"], bool(r["indexed"]), bool(r["stored"]), bool(r["multi_valued"]),
                bool(r["required"]), bool(r["is_key"]),
            )
    return list(seen.values())


def key_field(specs: list[FieldSpec]) -> FieldSpec:
    keys = [s for s in specs if s.is_key]
    if len(keys) != 1:
        raise ValueError("a schema needs exactly one key field")
    return keys[0]


# ----------------------------------------------------------------------------- type inference


def _inferred_type(dt: T.DataType, typed: bool) -> tuple[str, bool]:
    """Index type and multi-valued flag for a Spark column type."""
    if isinstance(dt, T.ArrayType):
        if not typed:
            return "strings", True
        item, _ = _inferred_type(dt.elementType, True)
        if item in ("string",):
            return "strings", True
        return item + "s", True
    if isinstance(dt, T.StringType):
        return "string", False
    if isinstance(dt, T.DoubleType):
        return "pdouble", False
    if isinstance(dt, T.FloatType):
        return "pfloat", False
    if isinstance(dt, T.LongType):
        return "plong", False
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "pdate", False
    if not typed:
        return "string", False
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return "pint", False
    if isinstance(dt, T.BooleanType):
        return "boolean", False
    if isinstance(dt, T.DateType):
        return "pdate", False
    if isinstance(dt, T.DecimalType):
        return "decimal", False
    if isinstance(dt, T.BinaryType):
        return "binary", False
    return "string", False


def inferred_fields(schema: T.StructType, typed: bool = True) -> list[FieldSpec]:
    """One field per column, typed from the Spark type alone (values are never read)."""
    out = []
    for f in schema.fields:
        t, multi = _inferred_type(f.dataType, typed)
        out.append(FieldSpec(f.name, t, True, True, multi, False, False))
    return out


def inferred_schema_frame(df: DataFrame, typed: bool = True, with_key: bool = True) -> DataFrame:
    """The field list that type inference gives ``df``: its columns, plus ``id`` and ``_version_``."""
    specs = inferred_fields(df.schema, typed)
    if with_key:
        specs = [FieldSpec(KEY, "string", True, True, False, True, True)] + specs + [
            FieldSpec(VERSION, "plong", True, True, False, False, False)
        ]
    return fields_frame(df.sparkSession, specs)


def _convert_item(c: Column, dt: T.DataType, typed: bool, tz: str) -> Column:
    if not typed:
        if isinstance(dt, (T.TimestampType,)):
            return instant_ms(c)
        if isinstance(dt, T.TimestampNTZType):
            return instant_ms(ntz_as_utc(c, tz))
        if isinstance(dt, (T.DoubleType, T.FloatType, T.LongType, T.StringType)):
            return c
        if isinstance(dt, (T.MapType, T.StructType)):
            return F.to_json(c)
        return c.cast("string")
    if isinstance(dt, (T.ShortType, T.ByteType)):
        return c.cast("int")
    if isinstance(dt, T.DateType):
        return date_to_utc_midnight(c)
    if isinstance(dt, T.TimestampType):
        return instant_ms(c)
    if isinstance(dt, T.TimestampNTZType):
        return instant_ms(ntz_as_utc(c, tz))
    if isinstance(dt, (T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dt, (T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType)):
        return c.cast("string")
    return c


def compact_array(c: Column) -> Column:
    """Drop null items, keep order and repeats; an empty result is missing (null)."""
    a = F.array_compact(c)
    return F.when(F.size(a) > 0, a)


def conform_inferred(df: DataFrame, typed: bool = True, tz: str = "UTC") -> tuple[DataFrame, list[FieldSpec]]:
    """Cast every column to its inferred field type in one ``select``."""
    specs = inferred_fields(df.schema, typed)
    cols = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, T.ArrayType):
            et = f.dataType.elementType
            if typed:
                conv = F.transform(c, lambda x: _convert_item(x, et, True, tz))
            else:
                conv = F.transform(c, lambda x: _convert_item(x, et, False, tz).cast("string"))
            cols.append(compact_array(conv).alias(f.name))
        else:
            cols.append(_convert_item(c, f.dataType, typed, tz).alias(f.name))
    return df.select(*cols), specs


def compact_multivalued(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Normalize array columns: null items dropped, order and repeats kept, empty as null."""
    arrays = {f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
    chosen = set(columns) if columns is not None else arrays
    return df.select(*[compact_array(quoted(c)).alias(c) if c in chosen else quoted(c) for c in df.columns])


# ----------------------------------------------------------------------------- name patterns


def conform_dynamic(df: DataFrame, field_specs: DataFrame, schema_name: str = "dynamic") -> DataFrame:
    """Type each column of ``df`` by name: explicit field, then longest pattern, then inference.

    A pattern has one leading or trailing ``*``.  Each column name is expanded into the
    explicit name and every ``*suffix`` / ``prefix*`` it could match, and joined to the field
    table on equality, so no pairwise comparison of columns and patterns is needed.
    """
    spark = df.sparkSession
    specs = (
        field_specs.withColumn("_order", F.monotonically_increasing_id())
        .filter(F.col("schema_name") == schema_name)
        .select("name", "type", "multi_valued", "_order")
    )
    inferred = [(i, f.name, *(_inferred_type(f.dataType, True))) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(inferred, "col_idx int, column string, inferred_type string, inferred_multi boolean")
    n = F.length("column")
    idx = F.sequence(F.lit(0), n)
    candidates = cols.select(
        "*",
        F.explode(
            F.concat(
                F.array(F.struct(F.col("column").alias("cand"), F.lit(1).alias("explicit"))),
                F.transform(idx, lambda i: F.struct(F.concat(F.lit("*"), F.substring("column", i + 1, 1 << 20)).alias("cand"), F.lit(0).alias("explicit"))),
                F.transform(idx, lambda i: F.struct(F.concat(F.substring("column", 1, i), F.lit("*")).alias("cand"), F.lit(0).alias("explicit"))),
            )
        ).alias("c"),
    ).select("col_idx", "column", "inferred_type", "inferred_multi", "c.cand", "c.explicit")
    matched = candidates.join(broadcast_if_small(specs), candidates["cand"] == specs["name"], "inner")
    best = matched.withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy("column").orderBy(F.desc("explicit"), F.desc(F.length("cand")), F.asc("_order"))
        ),
    ).filter(F.col("_r") == 1)
    out = cols.join(best.select("column", "type", "multi_valued"), "column", "left")
    return out.select(
        "col_idx",
        "column",
        F.coalesce("type", "inferred_type").alias("field_type"),
        F.coalesce("multi_valued", "inferred_multi").alias("multi_valued"),
        (F.coalesce("type", "inferred_type") != "ignored").alias("kept"),
    )


# ----------------------------------------------------------------------------- declared schemas


def project_declared(df: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """Keep the declared fields, matched case-sensitively; a missing field is a typed null."""
    present = set(df.columns)
    cols = []
    for s in specs:
        if s.name in present:
            cols.append(quoted(s.name).alias(s.name))
        else:
            cols.append(F.lit(None).cast(spark_type(s)).alias(s.name))
    return df.select(*cols)


def spark_type(s: FieldSpec, source: T.DataType | None = None) -> T.DataType:
    """The Spark type that holds a field; decimals of a ``source`` column keep their precision."""
    item = s.item_type
    source = source.elementType if isinstance(source, T.ArrayType) else source
    if item == "decimal" and isinstance(source, T.DecimalType):
        base: T.DataType = source
    elif item == "location":
        base = LOCATION
    elif item == "point":
        base = POINT
    elif item == "currency":
        base = MONEY
    elif item in SCALAR_SPARK_TYPES:
        base = SCALAR_SPARK_TYPES[item]
    else:
        base = T.StringType()
    return T.ArrayType(base) if s.multi_valued else base


def _coerce_scalar(c: Column, src: T.DataType, target: str, tz: str) -> tuple[Column, Column | None]:
    """Value converted to ``target`` and, for integer targets, a flag for a non-integer number."""
    is_text = isinstance(src, T.StringType)
    bad = None
    if target == "pdouble":
        v = text_to_double(c) if is_text else c.try_cast("double")
    elif target == "pfloat":
        v = text_to_float(c) if is_text else c.try_cast("float")
    elif target == "pint":
        if is_text:
            d = text_to_double(c)
            v = F.when(double_fits_int(d), d.cast("int"))
            bad = is_numeric_text(c) & ~F.coalesce(double_fits_int(d), F.lit(False))
        else:
            d = c.try_cast("double")
            v = F.when(double_fits_int(d), c.try_cast("int"))
            bad = c.isNotNull() & ~F.coalesce(double_fits_int(d), F.lit(False))
    elif target == "plong":
        if is_text:
            v = text_to_long(c)
            bad = is_numeric_text(c) & v.isNull()
        else:
            d = c.try_cast("double")
            v = c.try_cast("bigint")
            bad = c.isNotNull() & ~F.coalesce(double_fits_long(d), F.lit(False))
    elif target == "pdate":
        if is_text:
            v = parse_instant(c)
        elif isinstance(src, T.DateType):
            v = date_to_utc_midnight(c)
        elif isinstance(src, T.TimestampNTZType):
            v = instant_ms(ntz_as_utc(c, tz))
        else:
            v = instant_ms(c.try_cast("timestamp"))
    elif target == "boolean":
        v = flag_from_text(c) if is_text else c.try_cast("boolean")
    elif target == "binary":
        v = F.try_to_binary(c, F.lit("base64")) if is_text else c.try_cast("binary")
    elif target == "location":
        v = parse_location(c) if is_text else c
    elif target == "point":
        v = parse_point(c) if is_text else c
    elif target == "currency":
        v = parse_money(c) if is_text else c
    elif target == "decimal":
        v = c if isinstance(src, T.DecimalType) else F.when(is_numeric_text(c), F.trim(c).try_cast(SCALAR_SPARK_TYPES[target])) if is_text else c.try_cast(SCALAR_SPARK_TYPES[target])
    else:
        v = c if is_text else (F.to_json(c) if isinstance(src, (T.MapType, T.StructType)) else c.cast("string"))
    return v, bad


def parse_location(c: Column) -> Column:
    """``"lat,lon"`` text to a struct; invalid text or out-of-range values give null."""
    parts = F.split(c, ",")
    lat = text_to_double(F.try_element_at(parts, F.lit(1)))
    lon = text_to_double(F.try_element_at(parts, F.lit(2)))
    ok = (F.size(parts) == 2) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(ok, F.struct(lat.alias("lat"), lon.alias("lon")))


def parse_point(c: Column) -> Column:
    """Planar ``"x,y"`` text to a struct when both parts are numbers."""
    parts = F.split(c, ",")
    x = text_to_double(F.try_element_at(parts, F.lit(1)))
    y = text_to_double(F.try_element_at(parts, F.lit(2)))
    ok = (F.size(parts) == 2) & x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return F.when(ok, F.struct(x.alias("x"), y.alias("y")))


def money_parts(c: Column, default_code: str = "USD") -> tuple[Column, Column]:
    """``"amount,CODE"`` or a bare amount (in ``default_code``) as the amount's text, with all its digits, and the code.

    The amount is null if it is no finite number or the code is empty.
    """
    has_code = F.instr(c, ",") > 0
    text = F.trim(F.when(has_code, F.substring_index(c, ",", 1)).otherwise(c))
    code = F.when(has_code, F.upper(F.trim(F.substring_index(c, ",", -1)))).when(c.isNotNull(), F.lit(default_code))
    return F.when(is_numeric_text(text) & ~text.rlike("[NI]") & (code != ""), text), F.when(code != "", code)


def parse_money(c: Column, default_code: str = "USD") -> Column:
    """Money text to ``struct<amount, code>``, the amount rounded once, half up, to four decimals."""
    amount, code = money_parts(c, default_code)
    return F.when(c.isNotNull(), F.struct(amount.try_cast(MONEY["amount"].dataType).alias("amount"), code.alias("code")))


def conform_declared(df: DataFrame, specs: list[FieldSpec], tz: str = "UTC") -> DataFrame:
    """Project, coerce and validate in one ``select``.

    The result holds the declared fields, ``_errors`` (sorted distinct rule codes) and
    ``_row_text`` (the input row as text, for rejects).  Flags are computed from the raw values
    in the same projection as the casts, since after a cast ``"1.5"`` and ``"abc"`` look alike.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols, flags = [], []
    for s in specs:
        target_type = spark_type(s, present.get(s.name))
        if s.name not in present:
            v = F.lit(None).cast(target_type)
            cols.append(v.alias(s.name))
            if s.required:
                flags.append(F.when(v.isNull(), F.lit(f"missing_required:{s.name}")))
            continue
        src = present[s.name]
        c = quoted(s.name)
        item = s.item_type
        if s.multi_valued:
            if isinstance(src, T.ArrayType):
                et = src.elementType
                conv = F.transform(c, lambda x: _coerce_scalar(x, et, item, tz)[0])
                bad_items = F.exists(
                    c, lambda x: F.coalesce(_coerce_scalar(x, et, item, tz)[1], F.lit(False))
                ) if item in ("pint", "plong") else None
                v = compact_array(conv)
            else:
                sv, bad_items = _coerce_scalar(c, src, item, tz)
                v = F.when(sv.isNotNull(), F.array(sv))
            if bad_items is not None:
                flags.append(F.when(bad_items, F.lit(f"not_integer:{s.name}")))
        else:
            if isinstance(src, T.ArrayType):
                et = src.elementType
                items = F.array_compact(F.transform(c, lambda x: _coerce_scalar(x, et, item, tz)[0]))
                flags.append(F.when(F.size(items) > 1, F.lit(f"multiple_values:{s.name}")))
                v = F.try_element_at(items, F.lit(1))
                bad = F.exists(c, lambda x: F.coalesce(_coerce_scalar(x, et, item, tz)[1], F.lit(False))) if item in ("pint", "plong") else None
            else:
                v, bad = _coerce_scalar(c, src, item, tz)
            if bad is not None:
                flags.append(F.when(bad, F.lit(f"not_integer:{s.name}")))
        v = v.cast(target_type)
        cols.append(v.alias(s.name))
        if s.required:
            flags.append(F.when(v.isNull(), F.lit(f"missing_required:{s.name}")))
    errors = F.array_sort(F.array_distinct(F.array_compact(F.array(*flags)))) if flags else F.array().cast("array<string>")
    return df.select(*cols, errors.alias("_errors"), row_text(df.columns).alias("_row_text"), *[
        quoted(c).alias(c) for c in df.columns if c not in {s.name for s in specs}
    ])


def validate_documents(conformed: DataFrame, key: str) -> DataFrame:
    """Rows that break at least one rule: key and sorted distinct error codes."""
    return conformed.filter(F.size("_errors") > 0).select(quoted(key).alias(key), F.col("_errors").alias("errors"))


class RejectedRow(RuntimeError):
    """Raised by a build in fail mode when a row breaks the schema."""


def reject_rows(conformed: DataFrame, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Split conformed rows into good rows and rejects (``errors``, ``row_text``).

    In ``fail`` mode the good rows carry a ``raise_error`` guard in a filter, so the job fails
    on the first bad row with its values joined by a spaced pipe; Catalyst cannot prune a
    filter the way it prunes an unused column.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    bad = F.size("_errors") > 0
    rejects = conformed.filter(bad).select(
        F.col("_errors").alias("errors"), F.col("_row_text").alias("row_text"), *[
            c for c in conformed.columns if c not in ("_errors", "_row_text")
        ]
    )
    if on_error == "fail":
        guard = F.when(
            bad,
            F.raise_error(F.concat(F.lit("rejected row ["), F.array_join("_errors", ","), F.lit("]: "), F.col("_row_text"))),
        ).otherwise(F.lit(True))
        good = conformed.filter(guard.cast("boolean"))
    else:
        good = conformed.filter(~bad)
    return good.drop("_errors", "_row_text"), rejects


# ----------------------------------------------------------------------------- keys and versions


def assign_keys(df: DataFrame, key_cols: list[str] | None = None, key: str = KEY) -> DataFrame:
    """Add the required string key: from the given columns, else a SHA-256 of the row content.

    The content is the row as JSON, columns in table order, nulls omitted and times in UTC to
    the microsecond, so only identical rows share a key; the 64-hex-digit digest can never equal
    a short source key.
    """
    exact = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    content = F.sha2(F.to_json(F.struct(*[quoted(c) for c in df.columns]), exact), 256)
    if key_cols:
        if len(key_cols) == 1:
            given = quoted(key_cols[0]).cast("string")
        else:
            given = F.when(
                F.greatest(*[quoted(c).isNotNull() for c in key_cols]),
                F.to_json(F.struct(*[quoted(c) for c in key_cols])),
            )
        k = F.coalesce(given, content)
    else:
        k = content
    return df.withColumn(key, k)


def stamp_version(df: DataFrame, version: int | None) -> DataFrame:
    """Set ``_version_`` on every row to the caller's build number."""
    if version is None:
        raise ValueError("a build number is required")
    return df.withColumn(VERSION, F.lit(int(version)).cast("bigint"))


def dedup_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per non-null key: the greatest ``order_by`` wins whole.

    Ties are broken by a hash of the row content, so recomputing the plan keeps the same
    survivor and exact repeats collapse.  Spark turns the ``row_number() = 1`` filter into a
    partial group limit ahead of the shuffle.
    """
    tiebreak = F.xxhash64(*[quoted(c) for c in df.columns if not _is_map(df, c)])
    w = Window.partitionBy(quoted(key)).orderBy(quoted(order_by).desc_nulls_last(), tiebreak)
    return (
        df.filter(quoted(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def _is_map(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.MapType)


def limit_rows(df: DataFrame, n: int = -1, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows for a trial build; ``n <= 0`` keeps everything.

    With ``order_by`` the first ``n`` by that order, ties broken by the other orderable columns.
    """
    if n is None or n <= 0:
        return df
    if not order_by:
        return df.limit(n)
    rest = [c for c in df.columns if c not in order_by and not _is_map(df, c)]
    return df.orderBy(*[quoted(c) for c in order_by], *[quoted(c) for c in rest]).limit(n)


# ----------------------------------------------------------------------------- sparse values


def value_text(c: Column, dt: T.DataType, tz: str) -> Column:
    """A value as index text: numbers as Spark prints them, ISO-8601 UTC instants, base64 binary."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return iso_utc(c, tz)
    if isinstance(dt, T.BinaryType):
        return base64_flat(c)
    if isinstance(dt, (T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def field_values(docs: DataFrame, key: str = KEY, skip: tuple[str, ...] = (VERSION, SHARD), tz: str = "UTC") -> DataFrame:
    """Sparse documents: one row per (key, field, value_idx) for every value present.

    A scalar gives ``value_idx`` 0; an array one row per non-null item, indexed among the
    non-null items.  Every field becomes an array of structs in one projection and a single
    ``inline`` explodes them, so there is no union or repeated scan.
    """
    parts = []
    for f in docs.schema.fields:
        if f.name == key or f.name in skip:
            continue
        c = quoted(f.name)
        if isinstance(f.dataType, T.ArrayType):
            et = f.dataType.elementType
            parts.append(
                F.coalesce(
                    F.transform(
                        F.array_compact(c),
                        lambda x, i: F.struct(
                            F.lit(f.name).alias("field"), i.alias("value_idx"), value_text(x, et, tz).alias("value")
                        ),
                    ),
                    F.array(),
                )
            )
        else:
            parts.append(
                F.when(
                    c.isNotNull(),
                    F.array(F.struct(F.lit(f.name).alias("field"), F.lit(0).alias("value_idx"), value_text(c, f.dataType, tz).alias("value"))),
                ).otherwise(F.array())
            )
    if not parts:
        return docs.select(quoted(key).alias(key), F.lit(None).cast("string").alias("field"),
                           F.lit(None).cast("int").alias("value_idx"), F.lit(None).cast("string").alias("value")).limit(0)
    return docs.select(quoted(key).alias(key), F.inline(F.concat(*parts)))


def split_stored_indexed(docs: DataFrame, specs: list[FieldSpec], key: str, tz: str = "UTC") -> DataFrame:
    """Per document and field, a ``stored`` row for returned fields and an ``indexed`` row for searchable ones."""
    parts = []
    for s in specs:
        if s.name not in docs.columns:
            continue
        dt = docs.schema[s.name].dataType
        c = quoted(s.name)
        text = F.array_join(F.transform(c, lambda x: value_text(x, dt.elementType, tz)), ",") if isinstance(dt, T.ArrayType) else value_text(c, dt, tz)
        for role, flag in (("stored", s.stored), ("indexed", s.indexed)):
            if flag:
                parts.append(F.when(c.isNotNull(), F.array(F.struct(F.lit(s.name).alias("field"), F.lit(role).alias("role"), text.alias("value")))).otherwise(F.array()))
    return docs.select(quoted(key).alias(key), F.inline(F.concat(*parts)))


def coerce_boolean_binary(df: DataFrame, key: str, flag_col: str, blob_col: str) -> DataFrame:
    """Booleans read from text by their first character; binary carried as base64 text."""
    return df.select(
        quoted(key).alias(key),
        flag_from_text(quoted(flag_col)).alias("flag"),
        base64_flat(quoted(blob_col)).alias("blob_b64"),
    )


def with_spec(s: FieldSpec, **kw) -> FieldSpec:
    return replace(s, **kw)
