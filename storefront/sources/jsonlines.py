"""Decoding JSON Lines deliveries into typed records, with a rejects table.

A delivery is a table of ``line_no, value`` rows, one line of a JSON Lines file
each (``read_text_lines`` turns files into that shape). Every line is
classified once, JVM-side, and either accepted as a typed record or rejected
with the first reason that applies:

``not_json``
    The value is not exactly one JSON text. White space around it is allowed;
    a byte-order mark, single quotes, unquoted names, truncation or any text
    after the value are not. ``NaN``, ``Infinity`` and ``-Infinity`` are
    accepted as numbers.
``not_object``
    Valid JSON, but not an object (an array, number, string, ``null``).
``missing_field`` / ``bad_type``
    A field the reports need is absent or null, or has the wrong JSON type.
    Businesses: only when ``hours`` is present and not null, ``business_id``,
    ``state``, ``city`` and ``postal_code`` must be strings (checked in that
    order) and ``hours`` an object. Reviews: ``cool`` must be an integer, and
    when it is positive ``business_id`` must be a string.

A repeated key keeps its last value. In accepted records a field that is
absent or of another JSON type is null, except that an integer fills a
floating-point field.

How it runs: each line is parsed once by Spark's JSON reader (``from_json``)
into a struct holding every record field as a ``VARIANT``, which keeps each
value's JSON type, so the type checks are cheap lookups on the parsed value.
To tell "exactly one JSON text" from "a JSON text followed by more", the line
is parsed wrapped in ``[ ]``: trailing text then either breaks the array or
adds elements. The one form that survives that wrapper -- trailing text
starting with ``]`` -- needs a ``]`` in the line, and only such lines get a
second parse wrapped in ``{"k": }``, which that form breaks. Number tokens the
JSON reader accepts beyond ``NaN`` and ``Infinity`` (``+Infinity``, ``+INF``,
``-INF``) are looked for outside string literals, only on lines that contain
them at all. Substring tests use byte search (``contains``), and every
intermediate value is computed once in its own projection.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storefront.session import apply_job_conf

log = logging.getLogger(__name__)

# Options for Spark's JSON reader: strict JSON, plus NaN and Infinity numbers.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# Record fields and their Spark types, in output order.
BUSINESS_FIELDS = (
    ("business_id", "string"), ("name", "string"), ("address", "string"),
    ("city", "string"), ("state", "string"), ("postal_code", "string"),
    ("latitude", "double"), ("longitude", "double"), ("stars", "double"),
    ("review_count", "bigint"), ("is_open", "int"),
    ("attributes", "map<string,string>"), ("categories", "string"),
    ("hours", "map<string,string>"),
)
REVIEW_FIELDS = (
    ("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
    ("stars", "double"), ("useful", "bigint"), ("funny", "bigint"), ("cool", "bigint"),
    ("text", "string"), ("date", "string"),
)

# Fields that decide whether a line is accepted.
BUSINESS_CHECKED = ("business_id", "state", "city", "postal_code", "hours")
REVIEW_CHECKED = ("cool", "business_id")

REASONS = ("not_json", "not_object", "missing_field", "bad_type")
REJECT_COLUMNS = ("source", "line_no", "value", "reason")

# Number tokens Spark's JSON reader accepts but JSON with NaN/Infinity does not.
_EXTRA_NUMBER_TOKENS = r"\+Infinity|[+-]INF"


def _ddl(fields) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in fields)


BUSINESS_SCHEMA_DDL = _ddl(BUSINESS_FIELDS)
REVIEW_SCHEMA_DDL = _ddl(REVIEW_FIELDS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as ``line_no, value`` in one pass.

    ``line_no`` rises in the order of the scan and is unique, and stable for the same
    files and settings; it leaves gaps between the scan's partitions.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), "value")


def _wrapped_parse(value: Column) -> Column:
    """The line parsed as the elements of ``[<line>]`` (null if that is not JSON)."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<variant>", JSON_OPTIONS)


def _single_json_text(value: Column, wrapped: Column) -> Column:
    """Whether ``value`` is exactly one JSON text, given its ``_wrapped_parse``."""
    one_value = wrapped.isNotNull() & (F.size(wrapped) == 1)
    no_early_close = F.when(
        ~value.contains("]"), F.lit(True)
    ).otherwise(
        F.from_json(F.concat(F.lit('{"k":'), value, F.lit("}")), "variant", JSON_OPTIONS).isNotNull())
    strings_blanked = F.regexp_replace(F.regexp_replace(value, r"(?s)\\.", "_"), r'"[^"]*"', '""')
    may_hold_extra = value.contains("INF") | value.contains("+Infinity")
    no_extra_tokens = F.when(
        ~may_hold_extra, F.lit(True)
    ).otherwise(~strings_blanked.rlike(_EXTRA_NUMBER_TOKENS))
    return F.coalesce(one_value & no_early_close & no_extra_tokens, F.lit(False))


def _number_text(value: Column, name: str) -> Column:
    """The field's number exactly as written in the line (Spark renders a
    non-string JSON value read into a string field as its JSON text)."""
    return F.from_json(value, f"`{name}` string", JSON_OPTIONS)[name]


def _kind(v: Column, t: Column, written: Column | None = None) -> Column:
    """JSON type of a variant value ``v`` whose ``schema_of_variant`` is ``t``:
    absent, null, string, boolean, integer, fraction, object, array.

    A variant stores ``2.0`` like the integer ``2`` (a decimal of scale 0), and
    very large integers the same way. For those values only, ``written`` --
    the number's text in the line -- tells a fraction from an integer.
    """
    whole_decimal = t.rlike(r"^DECIMAL\(\d+,0\)$")
    if written is None:
        integer = (t == "BIGINT") | whole_decimal
    else:
        integer = (t == "BIGINT") | (whole_decimal & ~written.rlike("[.eE]"))
    return (F.when(v.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(integer, F.lit("integer"))
            .when(t.rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.lit("fraction"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("other")))


def _typed(v: Column, kind: Column, dtype: str) -> Column:
    """The field's value as ``dtype``, or null when absent or of another JSON type."""
    if dtype == "string":
        ok = kind == "string"
    elif dtype == "double":
        ok = kind.isin("integer", "fraction")
    elif dtype in ("bigint", "int"):
        ok = kind == "integer"
    else:
        ok = kind == "object"
    return F.when(ok, F.try_variant_get(v, "$", dtype))


def _require_string(kind: Column) -> Column:
    return (F.when(kind.isin("absent", "null"), F.lit("missing_field"))
            .when(kind != "string", F.lit("bad_type")))


def _first(*reasons: Column) -> Column:
    return reduce(lambda a, b: F.coalesce(a, b), reasons)


def _classify(lines: DataFrame, fields, record_reason, checked: tuple[str, ...], keep) -> DataFrame:
    """Parse each line once; add ``reason`` (null when accepted) and the typed fields to ``keep``.

    Only those and the ``checked`` fields are taken out of a line; ``keep=None`` means all.
    """
    typed_fields = [(name, dtype) for name, dtype in fields if keep is None or name in keep]
    fields = [(name, dtype) for name, dtype in fields if (name, dtype) in typed_fields or name in checked]
    names = [name for name, _ in fields]
    # Object lines are parsed straight into a struct holding each record field
    # as a variant (absent fields are null, JSON nulls are variant nulls), so
    # no field has to be looked up again. The parse is its own projection and
    # is referenced as a column from here on: each line is parsed once however
    # many checks read the result. Lines that do not start with "{" (rare) get
    # a generic parse instead, to tell "not JSON" from "not an object".
    record_type = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"
    value = F.col("value")
    wrapped = lines.select(
        "line_no", "value",
        F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{record_type}>",
                    JSON_OPTIONS).alias("_wrapped"),
        value.rlike(r"^[ \t\n\r]*\{").alias("_is_object"))
    is_json = (F.when(F.col("_is_object"), _single_json_text(value, F.col("_wrapped")))
               .otherwise(_single_json_text(value, _wrapped_parse(value))))
    parsed = wrapped.select("line_no", "value", "_is_object", is_json.alias("_is_json"),
                            F.get(F.col("_wrapped"), 0).alias("_first"))
    with_fields = parsed.select(
        "line_no", "value", "_is_json", "_is_object",
        *[F.when(F.col("_is_json") & F.col("_is_object"), F.col("_first")[n]).alias(f"_v_{n}")
          for n in names])
    # Each field's variant type name is computed once, in its own projection;
    # the type tests below then compare short strings.
    with_types = with_fields.select(
        "*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])
    integer_fields = {n for n, dtype in fields if dtype in ("bigint", "int")}
    kinds = {n: _kind(F.col(f"_v_{n}"), F.col(f"_t_{n}"),
                      _number_text(F.col("value"), n) if n in integer_fields else None)
             for n in names}
    with_kinds = with_types.select("*", *[k.alias(f"_k_{n}") for n, k in kinds.items()])
    kind = {n: F.col(f"_k_{n}") for n in names}
    value = {n: F.col(f"_v_{n}") for n in names}
    reason = (F.when(~F.col("_is_json"), F.lit("not_json"))
              .when(~F.col("_is_object"), F.lit("not_object"))
              .otherwise(record_reason(kind, value)))
    typed = [_typed(value[n], kind[n], dtype).alias(n) for n, dtype in typed_fields]
    # Emitting the row through a one-element ``inline`` keeps later filters on
    # ``reason`` above this point: pushed below it, they would parse each line
    # a second time.
    row = F.struct(F.col("line_no"), F.col("value"), reason.alias("reason"), *typed)
    return with_kinds.select(F.inline(F.array(row)))


def _business_reason(kind, value) -> Column:
    hours_given = ~kind["hours"].isin("absent", "null")
    checks = _first(*[_require_string(kind[n]) for n in ("business_id", "state", "city", "postal_code")],
                    F.when(kind["hours"] != "object", F.lit("bad_type")))
    return F.when(hours_given, checks)


def _review_reason(kind, value) -> Column:
    cool = (F.when(kind["cool"].isin("absent", "null"), F.lit("missing_field"))
            .when(kind["cool"] != "integer", F.lit("bad_type")))
    positive = F.try_variant_get(value["cool"], "$", "double") > 0
    business = F.when(positive, _require_string(kind["business_id"]))
    return _first(cool, business)


def classify_business_lines(lines: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Business lines with ``reason`` (null when accepted) and the typed fields to ``keep``, or all."""
    apply_job_conf(lines.sparkSession)
    return _classify(lines, BUSINESS_FIELDS, _business_reason, BUSINESS_CHECKED, keep)


def classify_review_lines(lines: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Review lines with ``reason`` (null when accepted) and the typed fields to ``keep``, or all."""
    apply_job_conf(lines.sparkSession)
    return _classify(lines, REVIEW_FIELDS, _review_reason, REVIEW_CHECKED, keep)


def accepted(classified: DataFrame, fields) -> DataFrame:
    """Accepted lines as typed records: ``line_no`` and the record fields."""
    return classified.filter(F.col("reason").isNull()).select("line_no", *[n for n, _ in fields])


def rejected(classified: DataFrame, source: str) -> DataFrame:
    """Rejected lines: ``source, line_no, value, reason``."""
    return (classified.filter(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "line_no", "value", "reason"))


def scan_businesses(lines: DataFrame) -> DataFrame:
    """Decode a business delivery into typed business records (accepted lines only)."""
    return accepted(classify_business_lines(lines), BUSINESS_FIELDS)


def scan_reviews(lines: DataFrame) -> DataFrame:
    """Decode a review delivery into typed review records (accepted lines only)."""
    return accepted(classify_review_lines(lines), REVIEW_FIELDS)


def reject_bad_records(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """The quarantine: every rejected business and review line with its reason."""
    return (rejected(classify_business_lines(business_lines, ()), "business")
            .unionByName(rejected(classify_review_lines(review_lines, ()), "review")))


def outcome_counts(classified: DataFrame, source: str) -> DataFrame:
    """Lines per decoding outcome (``accepted`` or the reason) for one source."""
    return (classified.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .select(F.lit(source).alias("source"), "outcome", "lines"))


def reject_counts_by_reason(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Run summary: lines per (source, outcome); per source they sum to the input."""
    return (outcome_counts(classify_business_lines(business_lines, ()), "business")
            .unionByName(outcome_counts(classify_review_lines(review_lines, ()), "review")))


def _counted(classified: DataFrame, source: str) -> tuple[DataFrame, Observation]:
    """``classified`` with its read, accepted and rejected lines counted as they pass."""
    obs, ok = Observation(f"{source}_lines"), F.col("reason").isNull()
    return classified.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if(ok).alias("accepted"),
                              F.count_if(~ok).alias("rejected")), obs


def _told(obs: Observation, source: str) -> dict:
    counts = obs.get
    log.info("%s lines: read %d, accepted %d, rejected %d", source,
             counts["read"], counts["accepted"], counts["rejected"])
    if counts["rejected"]:
        log.warning("%s delivery: %d lines quarantined", source, counts["rejected"])
    return counts


def stage_delivery(classified: DataFrame, keep: tuple[str, ...] | list[str], path: str,
                   source: str) -> dict:
    """Write a classified delivery in one pass, split by outcome.

    ``path/status=accepted`` holds the ``keep`` fields of accepted lines and
    ``path/status=rejected`` the quarantine (``line_no``, raw ``value``,
    ``reason``). Read, accepted and rejected counts are taken during the same
    write, logged, and returned; rejected lines raise a warning per source.
    """
    counted, obs = _counted(classified, source)
    ok = F.col("reason").isNull()
    staged = counted.select(
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "line_no",
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in keep])
    staged.write.mode("overwrite").partitionBy("status").parquet(path)
    return _told(obs, source)


def read_staged(spark: SparkSession, path: str, status: str, fields=(), line_no: str = "bigint") -> DataFrame:
    """The ``accepted`` or ``rejected`` part of a staged delivery, with the given record fields.

    ``line_no`` is the type of whatever the delivery names its lines by.

    The schema is stated, so that a delivery without any line reads as an empty table.
    """
    schema = _ddl([("line_no", line_no), ("value", "string"), ("reason", "string"), *fields, ("status", "string")])
    return spark.read.schema(schema).parquet(path).filter(F.col("status") == status).drop("status")


def write_rejects(classified: DataFrame, path: str, source: str) -> DataFrame:
    """Write the rejected lines only, log the counts, and return what was written."""
    counted, obs = _counted(classified, source)
    rejected(counted, source).write.mode("overwrite").parquet(path)
    _told(obs, source)
    return classified.sparkSession.read.schema("source string, line_no bigint, value string, reason string").parquet(path)
