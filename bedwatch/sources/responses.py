"""Parsing landed API responses (XML) inside the JVM.

Responses carry a result code, items and notice texts, mostly laid out like this, but at times wrapped in other
elements or in another order::

    <response>
      <header><resultCode>00</resultCode><resultMsg>OK</resultMsg></header>
      <body><items><item>...</item>...</items><totalCount>1</totalCount></body>
    </response>

``from_xml`` needs to know where elements stand, so each response is read in two steps. Inside a wrapper element, it
shows whether the text is one well-formed document and nothing more. Then the elements that matter are cut out in
document order, wherever they stand, and ``from_xml`` reads them side by side with a fixed, all-string schema (never
inferred: a result code ``00`` must stay text). Each tag of an item is read as an array so that the *first*
occurrence can be taken, surrounding white space is kept, an empty element reads as ``''`` and an absent one as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_CODES = ("00", "0000")

BED_TAGS = (
    "hpid", "dutyName", "dutyTel3", "hvec", "hvoc", "hvgc",
    "hvctayn", "hvmriayn", "hvangioayn", "hvventiayn",
)
NOTICE_TAGS = ("hpid", "symBlkMsg", "symBlkSttDtm")
DIRECTORY_TAGS = (
    "hpid", "dutyName", "dutyAddr", "dutyTel3", "dutyEryn", "wgs84Lat", "wgs84Lon", "hpbdn",
    "MKioskTy1", "MKioskTy3", "MKioskTy25", "MKioskTy10",
)

_CORRUPT = "_corrupt_record"
_NOTICE = "symBlkMsg"
_ENVELOPE = ("resultCode", "resultMsg", "totalCount")
_WRAPPER = "landed-response"
_OTHERS = "xs_any"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "wildcardColName": _OTHERS,
}
# What stands at the top of a document: elements named response, other elements, and text.
_SHAPE = f"response array<struct<_none: string>>, {_OTHERS} array<string>, _VALUE string, {_CORRUPT} string"
_DECLARATION = r"^\x{FEFF}?<\?xml\s[^>]*\?>"  # allowed at the very start only
_ASIDE = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?.*?\?>"  # comments and instructions, but not inside of CDATA
_CDATA = "<![CDATA["


def _element(tag: str) -> str:
    """Pattern of a whole element without elements of the same name in it."""
    attributes = r"""(?:\s(?:[^>"'/]|/(?!>)|"[^"]*+"|'[^']*+')*+)?"""
    return rf"(?s)<{tag}{attributes}(?:/>|>.*?</{tag}\s*>)"


def _wrapped(*parts: Column) -> Column:
    return F.concat(F.lit(f"<{_WRAPPER}>"), *parts, F.lit(f"</{_WRAPPER}>"))


def _without_asides(xml: Column) -> Column:
    """The document without comments and instructions, CDATA spelled as ordinary text, so that each tag in it is one."""
    def spelled(part: Column, i: Column) -> Column:
        inside = F.substring_index(part, "]]>", 1)
        text = F.replace(F.replace(F.replace(inside, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        return F.when(i == 0, part).otherwise(F.concat(text, F.substr(part, F.length(inside) + 4)))

    kept = F.regexp_replace(xml, _ASIDE, "$1")
    return F.when(F.contains(kept, F.lit(_CDATA)), F.array_join(F.transform(F.split(kept, r"<!\[CDATA\["), spelled), "")).otherwise(kept)


def _parts_schema(item_tags) -> T.StructType:
    item = T.StructType([T.StructField(t, T.ArrayType(T.StringType())) for t in dict.fromkeys(item_tags)])
    texts = [T.StructField(t, T.StringType()) for t in (*_ENVELOPE, _NOTICE, _CORRUPT)]
    return T.StructType([T.StructField("item", T.ArrayType(item)), *texts])


def first(arr: Column) -> Column:
    """First element of an array, NULL for a NULL or empty array."""
    return F.try_element_at(arr, F.lit(1))


def parse(responses: DataFrame, item_tags=BED_TAGS + DIRECTORY_TAGS + NOTICE_TAGS) -> DataFrame:
    """Add ``doc`` (codes, items and the first notice text) and ``parse_ok``; every other column is kept.

    A document with an item inside another item has no defined reading and counts as not well-formed.
    """
    shape = F.from_xml(_wrapped(F.regexp_replace("xml", _DECLARATION, "")), _SHAPE, _XML_OPTIONS)
    firsts = [F.regexp_extract("_plain", _element(t), 0) for t in (*_ENVELOPE, _NOTICE)]
    items = F.array_join(F.regexp_extract_all("_plain", F.lit(_element("item")), F.lit(0)), "")
    roots = F.coalesce(F.size("_shape.response"), F.lit(0)) + F.coalesce(F.size(f"_shape.{_OTHERS}"), F.lit(0))
    one_document = F.col(f"_shape.{_CORRUPT}").isNull() & (roots == 1) & ~F.coalesce(F.col("_shape._VALUE"), F.lit("")).rlike(r"\S")
    return (
        responses.withColumn("_shape", shape).withColumn("_plain", _without_asides(F.col("xml")))
        .withColumn("doc", F.from_xml(_wrapped(*firsts, items), _parts_schema(item_tags), _XML_OPTIONS))
        .withColumn("parse_ok", F.coalesce(one_document & F.col(f"doc.{_CORRUPT}").isNull(), F.lit(False)))
        .drop("_shape", "_plain")
    )


def envelope(tag: str) -> Column:
    """Text of the first element of an envelope tag."""
    return F.when(F.col("parse_ok"), F.col(f"doc.{tag}"))


def result_code() -> Column:
    return envelope("resultCode")


def accepted() -> Column:
    """Well-formed and the first result code is exactly ``00`` or ``0000``."""
    return F.col("parse_ok") & F.coalesce(result_code().isin(*SUCCESS_CODES), F.lit(False))


def rejection_reason() -> Column:
    return F.when(~F.col("parse_ok"), "parse_error").when(~accepted(), "bad_code")


def items() -> Column:
    """All items of a parsed document, in document order; empty when it has none."""
    return F.coalesce(F.col("doc.item"), F.array())


def notice_text() -> Column:
    """The first notice text of a parsed document."""
    return F.col(f"doc.{_NOTICE}")


def scan_responses(responses: DataFrame) -> DataFrame:
    """Envelope of every landed response: parse status, code, message, declared total, item count."""
    p = parse(responses, item_tags=("hpid",))
    return p.select(
        "endpoint", "fetched_at", "request_hpid", "page_no", "parse_ok",
        envelope("resultCode").alias("result_code"),
        envelope("resultMsg").alias("result_msg"),
        envelope("totalCount").alias("total_count"),
        F.when(F.col("parse_ok"), F.size(items())).cast("int").alias("item_count"),
    )


def gate_responses(responses: DataFrame, keep=()) -> DataFrame:
    """Accepted or rejected, with the reason, for every landed response (rejects are a side output)."""
    p = parse(responses, item_tags=("hpid",))
    return p.select(
        "endpoint", "fetched_at", "request_hpid", "page_no", *keep,
        accepted().alias("accepted"),
        rejection_reason().alias("reason"),
        result_code().alias("result_code"),
    )


def accepted_items(responses: DataFrame, endpoint: str, item_tags, keep=()) -> DataFrame:
    """One row per item of each accepted response of ``endpoint``, in document order.

    Columns: ``fetched_at``, ``page_no``, those of the response named in ``keep``, ``pos`` (0-based) and one
    column per tag with the text of the item's first child of that name, untouched.
    """
    p = parse(responses.filter(F.col("endpoint") == endpoint).select("fetched_at", "page_no", *keep, "xml"), item_tags)
    # Rejected documents explode to nothing; no filter is needed, so the
    # optimizer has no predicate to copy below the parse (which would parse twice).
    only_accepted = F.when(accepted(), items())
    exploded = p.select("fetched_at", "page_no", *keep, F.posexplode(only_accepted).alias("pos", "item"))
    return exploded.select(
        "fetched_at", "page_no", *keep, F.col("pos").cast("int").alias("pos"),
        *[first(F.col(f"item.{t}")).alias(t) for t in dict.fromkeys(item_tags)],
    )
