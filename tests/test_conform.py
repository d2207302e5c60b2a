"""Conformance: declared projection, inference, numeric and array coercion, keys and limits."""

from __future__ import annotations

import decimal
import math

import pytest
from pyspark.sql import functions as F

from shardex.functions.scalars import parse_instant, text_to_double
from shardex.operators import conform as C


def test_declared_projection_drops_undeclared_and_rejects_missing_key(spark):
    df = spark.createDataFrame([("a", "payload", 1), ("b", None, 2), (None, "x", 3)], "doc_id string, raw_data string, extra int")
    specs = [C.FieldSpec("doc_id", "string", True, True, False, True, True), C.FieldSpec("raw_data", "string", False, True),
             C.FieldSpec("_version_", "plong")]
    conformed = C.conform_declared(df, specs)
    good, rejects = C.reject_rows(conformed, "quarantine")
    assert sorted(r["doc_id"] for r in good.collect()) == ["a", "b"]
    assert "extra" not in C.project_declared(df, specs).columns
    bad = rejects.collect()
    assert len(bad) == 1 and bad[0]["errors"] == ["missing_required:doc_id"] and bad[0]["row_text"] == "null | x | 3"
    failing, _ = C.reject_rows(conformed, "fail")
    with pytest.raises(Exception, match="missing_required:doc_id"):
        failing.collect()


def test_project_declared_matches_names_case_sensitively(spark):
    df = spark.createDataFrame([("k", "v")], "DOC_ID string, raw_data string")
    out = C.project_declared(df, [C.FieldSpec("doc_id", "string"), C.FieldSpec("raw_data", "string")]).collect()[0]
    assert out["doc_id"] is None and out["raw_data"] == "v"


def test_type_inference_typed_and_reference(spark):
    df = spark.createDataFrame(
        [], "d double, f float, l bigint, s string, ts timestamp, i int, tags array<string>, xs array<double>, "
            "b boolean, day date, m map<string,int>, st struct<a:int>"
    )
    typed = {s.name: s.type for s in C.inferred_fields(df.schema, True)}
    ref = {s.name: s.type for s in C.inferred_fields(df.schema, False)}
    assert typed == {"d": "pdouble", "f": "pfloat", "l": "plong", "s": "string", "ts": "pdate", "i": "pint",
                     "tags": "strings", "xs": "pdoubles", "b": "boolean", "day": "pdate", "m": "string", "st": "string"}
    assert ref == {"d": "pdouble", "f": "pfloat", "l": "plong", "s": "string", "ts": "pdate", "i": "string",
                   "tags": "strings", "xs": "strings", "b": "string", "day": "string", "m": "string", "st": "string"}


def test_numeric_text(spark):
    # Made-up values covering every accepted and refused form.
    cases = {"1.5": 1.5, " 2 ": 2.0, "1e3": 1000.0, ".5": 0.5, "-Infinity": -math.inf, "abc": None, "": None,
             "1,000": None, "1_000": None, "inf": None, "1d": None, "0x1p3": None, "１２": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", text_to_double("v").alias("x")).collect()}
    for k, want in cases.items():
        assert got[k] == want, k
    nan = spark.createDataFrame([("NaN",)], "v string").select(text_to_double("v").alias("x")).first()["x"]
    assert math.isnan(nan)


def test_integer_target_flags_fractions_and_overflow(spark):
    df = spark.createDataFrame([("a", "1.5"), ("b", "3000000000"), ("c", "abc"), ("d", " 7 "), ("e", "2.0")], "doc_id string, n string")
    specs = [C.FieldSpec("doc_id", "string", required=True, is_key=True), C.FieldSpec("n", "pint")]
    rows = {r["doc_id"]: r for r in C.conform_declared(df, specs).collect()}
    assert rows["a"]["_errors"] == ["not_integer:n"] and rows["b"]["_errors"] == ["not_integer:n"]
    assert rows["c"]["_errors"] == [] and rows["c"]["n"] is None
    assert rows["d"]["n"] == 7 and rows["e"]["n"] == 2


def test_decimal_source_for_double_field(spark):
    df = spark.createDataFrame([("a", decimal.Decimal("12.50"))], "doc_id string, v decimal(10,2)")
    out = C.conform_declared(df, [C.FieldSpec("doc_id", "string", is_key=True), C.FieldSpec("v", "pdouble")]).first()
    assert out["v"] == 12.5


def test_numeric_arrays(spark):
    df = spark.createDataFrame(
        [("a", ["2", None, "1", "2"]), ("b", None), ("c", []), ("d", [None]), ("e", ["1", "x"]), ("f", ["1", "2"])],
        "doc_id string, xs array<string>",
    )
    specs = [C.FieldSpec("doc_id", "string", is_key=True), C.FieldSpec("xs", "pdoubles", multi_valued=True)]
    got = {r["doc_id"]: r["xs"] for r in C.conform_declared(df, specs).collect()}
    assert got == {"a": [2.0, 1.0, 2.0], "b": None, "c": None, "d": None, "e": [1.0], "f": [1.0, 2.0]}
    single = [C.FieldSpec("doc_id", "string", is_key=True), C.FieldSpec("xs", "pdouble")]
    errs = {r["doc_id"]: r["_errors"] for r in C.conform_declared(df, single).collect()}
    assert errs["f"] == ["multiple_values:xs"] and errs["a"] == ["multiple_values:xs"] and errs["e"] == []


def test_dedup_keeps_latest_whole_row_and_limits(spark):
    df = spark.createDataFrame([("a", 1, "old"), ("a", 2, None), ("b", 1, "x"), (None, 5, "n")], "id string, seq int, v string")
    got = sorted(tuple(r) for r in C.dedup_by_key(df, "id", "seq").collect())
    assert got == [("a", 2, None), ("b", 1, "x")]
    base = df.filter(F.col("id").isNotNull())
    assert [C.limit_rows(base, n).count() for n in (-1, 0, 2, 9)] == [3, 3, 2, 3]


def test_parse_instant_forms(spark):
    # Made-up date texts in every accepted and refused form.
    texts = ["2020-01-02", "2020-01-02T03:04:05Z", "2020-01-02 03:04:05.123456", "2020-01-02T03:04:05+02:00",
             "2020-01-02T03:04:05.9999-01:30", "02/01/2020", "not recorded", None, "2020-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = {r["raw"]: r["ts"] for r in df.select("raw", F.date_format(parse_instant("raw"), "yyyy-MM-dd HH:mm:ss.SSS").alias("ts")).collect()}
    assert got["2020-01-02"] == "2020-01-02 00:00:00.000"
    assert got["2020-01-02T03:04:05Z"] == "2020-01-02 03:04:05.000"
    assert got["2020-01-02 03:04:05.123456"] == "2020-01-02 03:04:05.123"
    assert got["2020-01-02T03:04:05+02:00"] == "2020-01-02 01:04:05.000"
    assert got["2020-01-02T03:04:05.9999-01:30"] == "2020-01-02 04:34:05.999"
    assert got["02/01/2020"] is None and got["not recorded"] is None and got[None] is None and got["2020-02-30"] is None


def test_dynamic_typing(spark, sf):
    specs = spark.read.parquet(f"{sf}/field_specs.parquet")
    df = spark.createDataFrame([], "id string, size_i int, sizes_is array<int>, code_s_ns string, body_txt_en string, "
                                    "ignored_x string, attr_size_i string, other_col double")
    got = {r["column"]: (r["field_type"], r["kept"]) for r in C.conform_dynamic(df, specs).collect()}
    assert got["size_i"] == ("pint", True) and got["sizes_is"] == ("pints", True)
    assert got["code_s_ns"] == ("string", True) and got["body_txt_en"] == ("text_en", True)
    assert got["ignored_x"][1] is False and got["attr_size_i"] == ("text_general", True)
    assert got["other_col"] == ("pdouble", True) and got["id"] == ("string", True)


def test_assign_keys_content_hash(spark):
    df = spark.createDataFrame([("k1", "x"), (None, "y"), (None, "y"), (None, "z")], "id string, v string")
    keys = [r["key"] for r in C.assign_keys(df, ["id"], key="key").collect()]
    assert keys[0] == "k1" and keys[1] == keys[2] and keys[1] != keys[3] and len(keys[1]) == 64


def test_boolean_and_binary(spark):
    df = spark.createDataFrame([("a", "true", b"\x00\x01"), ("b", " true", None), ("c", "T", None), ("d", "", None), ("e", None, None)],
                               "id string, flag_b string, blob binary")
    got = {r["id"]: (r["flag"], r["blob_b64"]) for r in C.coerce_boolean_binary(df, "id", "flag_b", "blob").collect()}
    assert got == {"a": (True, "AAE="), "b": (False, None), "c": (True, None), "d": (False, None), "e": (None, None)}
