"""Topic records: decoding and encoding the JSON message of one reading.

A record's value is UTF-8 JSON with 13 fields. Decoding parses the text once
into variants and reads each field only when its JSON type is right: a count
must be a JSON integer that fits 32 bits, every other field a JSON string.
Anything else (a count sent as ``"5"``, truncated JSON, a non-object) becomes
NULL instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedwatch.functions.time import iso_text, parse_local_iso

COUNT_FIELDS = ("hvec", "hvoc", "hvgc")
TEXT_FIELDS = (
    "hpid", "hpname", "hvctayn", "hvventiayn", "hvmriayn", "hvangioayn",
    "notice_msg", "duty_tel", "data_type", "created_at",
)
# Field order of the message schema.
MESSAGE_FIELDS = (
    "hpid", "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvventiayn", "hvmriayn",
    "hvangioayn", "notice_msg", "duty_tel", "data_type", "created_at",
)

MESSAGE_SCHEMA = T.StructType([
    T.StructField(f, T.IntegerType() if f in COUNT_FIELDS else T.StringType()) for f in MESSAGE_FIELDS
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

_JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def value_text(value: Column | str = "value") -> Column:
    """Record bytes as text, invalid UTF-8 replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


_AS_VARIANTS = "array<struct<" + ",".join(f"`{f}`:variant" for f in MESSAGE_FIELDS) + ">>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(value: Column) -> Column:
    """The JSON array of a record and an empty object, as structs of variants; NULL unless the record starts an object.

    Only a record that is one whole object gives two elements: text after the object breaks the array, ends it early
    or adds to it. Of repeated keys the last counts.
    """
    text = value.cast("string")
    is_object = F.is_valid_utf8(text) & text.rlike(_JSON_OBJECT_START)
    return F.when(is_object, F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _AS_VARIANTS, _STRICT))


def _json_type(fields: Column, field: str) -> Column:
    """JSON type name of one field (``STRING``, ``BIGINT``, ``VOID`` for null, ...); NULL if absent."""
    return F.schema_of_variant(fields[field])


def _field(fields: Column, field: str) -> Column:
    t = _json_type(fields, field)
    if field in COUNT_FIELDS:
        return F.when(t == "BIGINT", F.try_variant_get(fields[field], "$", "int"))
    return F.when(t == "STRING", F.variant_get(fields[field], "$", "string"))


def _once(value: Column, build) -> Column:
    """``build(fields)`` over the record's fields (a struct of variants), parsed once.

    The parse sits inside a one-element ``transform``, so when the optimizer
    copies this expression (into a pushed-down filter, say) the document is
    still parsed once per copy rather than once per field.
    """
    fields = F.transform(F.array(_parsed(value)), lambda found: F.when(F.size(found) == 2, F.get(found, F.lit(0))))
    return F.element_at(F.transform(fields, build), 1)


def _fields(fields: Column) -> Column:
    return F.struct(*[_field(fields, f).alias(f) for f in MESSAGE_FIELDS])


def _fields_with_time(fields: Column) -> Column:
    created = _field(fields, "created_at")
    return F.struct(*[_field(fields, f).alias(f) for f in MESSAGE_FIELDS], parse_local_iso(created).alias("payload_time"))


def decode(records: DataFrame, keep=("partition", "offset"), payload_time: bool = False) -> DataFrame:
    """Record bytes to the 13 message fields; columns in ``keep`` are carried along.

    With ``payload_time`` the payload's ``created_at`` is also read as a local
    wall-clock timestamp (``payload_time``), NULL when missing or unreadable.
    """
    build = _fields_with_time if payload_time else _fields
    return records.select(*keep, _once(F.col("value"), build).alias("_m")).select(*keep, "_m.*")


def _reason(fields: Column) -> Column:
    mismatches = []
    for f in MESSAGE_FIELDS:
        t = _json_type(fields, f)
        if f in COUNT_FIELDS:
            bad = (t != "VOID") & ((t != "BIGINT") | F.try_variant_get(fields[f], "$", "int").isNull())
        else:
            bad = (t != "VOID") & (t != "STRING")
        mismatches.append(F.coalesce(bad, F.lit(False)))
    any_mismatch = mismatches[0]
    for m in mismatches[1:]:
        any_mismatch = any_mismatch | m
    return F.when(fields.isNull(), "malformed_json").when(any_mismatch, "type_mismatch")


def rejects(records: DataFrame) -> DataFrame:
    """Records that fail decoding, with the reason, as a side output beside the fact.

    ``malformed_json``: not valid UTF-8 text of a JSON object (NULL value included).
    ``type_mismatch``: a known field present with the wrong JSON type; null is fine.
    Each record yields a zero- or one-element array of reasons that is
    exploded, so there is no filter for the optimizer to copy below the parse.
    """
    reasons = _once(F.col("value"), lambda fields: F.filter(F.array(_reason(fields)), lambda r: r.isNotNull()))
    return records.select("partition", "offset", "timestamp", "value", F.explode(reasons).alias("reason")).select(
        "partition", "offset", "timestamp", "reason", value_text().alias("value")
    )


def message_json(created_at: Column | None = None) -> Column:
    """UTF-8 JSON object of the 13 message fields; NULLs written, non-ASCII unescaped.

    ``created_at`` defaults to the row's ``created_at`` rendered as ISO text.
    """
    ts = iso_text(F.col("created_at")) if created_at is None else created_at
    fields = [ts.alias("created_at") if f == "created_at" else F.col(f) for f in MESSAGE_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

_DECODED_SQL = """
WITH t AS (SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS s FROM er_messages),
j AS (SELECT "partition", "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS v FROM t)
SELECT "partition", "offset",
  CASE WHEN json_type(v, '$.hpid') = 'VARCHAR' THEN json_extract_string(v, '$.hpid') END AS hpid,
  CASE WHEN json_type(v, '$.hpname') = 'VARCHAR' THEN json_extract_string(v, '$.hpname') END AS hpname,
  CASE WHEN json_type(v, '$.hvec') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.hvec') AS INTEGER) END AS hvec,
  CASE WHEN json_type(v, '$.hvoc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.hvoc') AS INTEGER) END AS hvoc,
  CASE WHEN json_type(v, '$.hvgc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.hvgc') AS INTEGER) END AS hvgc,
  CASE WHEN json_type(v, '$.hvctayn') = 'VARCHAR' THEN json_extract_string(v, '$.hvctayn') END AS hvctayn,
  CASE WHEN json_type(v, '$.hvventiayn') = 'VARCHAR' THEN json_extract_string(v, '$.hvventiayn') END AS hvventiayn,
  CASE WHEN json_type(v, '$.hvmriayn') = 'VARCHAR' THEN json_extract_string(v, '$.hvmriayn') END AS hvmriayn,
  CASE WHEN json_type(v, '$.hvangioayn') = 'VARCHAR' THEN json_extract_string(v, '$.hvangioayn') END AS hvangioayn,
  CASE WHEN json_type(v, '$.notice_msg') = 'VARCHAR' THEN json_extract_string(v, '$.notice_msg') END AS notice_msg,
  CASE WHEN json_type(v, '$.duty_tel') = 'VARCHAR' THEN json_extract_string(v, '$.duty_tel') END AS duty_tel,
  CASE WHEN json_type(v, '$.data_type') = 'VARCHAR' THEN json_extract_string(v, '$.data_type') END AS data_type,
  CASE WHEN json_type(v, '$.created_at') = 'VARCHAR' THEN json_extract_string(v, '$.created_at') END AS created_at
FROM j
"""

DECODE_JSON_SQL = _DECODED_SQL

_PHONE_REGION_SQL = """CASE
  WHEN starts_with(duty_tel, '02') THEN '서울' WHEN starts_with(duty_tel, '031') THEN '경기'
  WHEN starts_with(duty_tel, '032') THEN '인천' WHEN starts_with(duty_tel, '033') THEN '강원'
  WHEN starts_with(duty_tel, '041') THEN '충남' WHEN starts_with(duty_tel, '042') THEN '대전'
  WHEN starts_with(duty_tel, '043') THEN '충북' WHEN starts_with(duty_tel, '044') THEN '세종'
  WHEN starts_with(duty_tel, '051') THEN '부산' WHEN starts_with(duty_tel, '052') THEN '울산'
  WHEN starts_with(duty_tel, '053') THEN '대구' WHEN starts_with(duty_tel, '054') THEN '경북'
  WHEN starts_with(duty_tel, '055') THEN '경남' WHEN starts_with(duty_tel, '061') THEN '전남'
  WHEN starts_with(duty_tel, '062') THEN '광주' WHEN starts_with(duty_tel, '063') THEN '전북'
  WHEN starts_with(duty_tel, '064') THEN '제주' ELSE '기타' END"""

REGION_FROM_PHONE_SQL = f"""
SELECT "partition", "offset", duty_tel, {_PHONE_REGION_SQL} AS region FROM ({_DECODED_SQL})
"""

REPLAY_TOPIC_BATCH_SQL = f"""
SELECT "partition", "offset", hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn, hvventiayn,
  notice_msg, duty_tel, data_type,
  CASE WHEN regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?')
       THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at,
  {_PHONE_REGION_SQL} AS region
FROM ({_DECODED_SQL})
"""

STAMP_INGEST_TIME_SQL = """
SELECT "partition", "offset", TIMESTAMP '2026-03-23 00:30:00' AS created_at FROM er_messages
"""


def _mismatch_sql(field: str) -> str:
    t = f"json_type(v, '$.{field}')"
    if field in COUNT_FIELDS:
        return (f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({t} NOT IN ('BIGINT', 'UBIGINT') "
                f"OR TRY_CAST(json_extract_string(v, '$.{field}') AS INTEGER) IS NULL))")
    return f"({t} IS NOT NULL AND {t} NOT IN ('NULL', 'VARCHAR'))"


MESSAGE_REJECTS_SQL = f"""
WITH t AS (SELECT "partition", "offset", "timestamp", CASE WHEN value IS NOT NULL THEN decode(value) END AS s FROM er_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS v FROM t),
r AS (SELECT "partition", "offset", "timestamp", s,
        CASE WHEN v IS NULL THEN 'malformed_json'
             WHEN {' OR '.join(_mismatch_sql(f) for f in MESSAGE_FIELDS)} THEN 'type_mismatch' END AS reason
      FROM j)
SELECT "partition", "offset", "timestamp", reason, s AS value FROM r WHERE reason IS NOT NULL
"""
