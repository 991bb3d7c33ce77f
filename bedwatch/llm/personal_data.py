"""Find personal data and secrets in texts, and mask them.

Addresses, card and phone numbers follow fixed rules. Beyond them, candidates (keys, tokens, and numbers that
run into others) are judged by weak supervision: three labelers vote on every span, by its format (regex), by
lists of known prefixes, endings and lengths (gazetteer), and by what stands before it (context).
Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is, and the
resulting probabilities train a naive Bayes classifier on the span's kind, length and make-up, which decides.

All steps are DataFrame operations. Texts are scanned once and not shuffled; what moves are the spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwatch.sources.landed import read_table

KINDS = ("email", "ip", "card", "phone")
# Possessive forms: nothing that they give back could complete a match, and long runs need no stack. A match starts
# where a run of its characters starts, or right after the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "other": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+"
             r"|(?<![0-9])[0-9]{16}(?![0-9])|\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9])",
}
BYTE_NUMBER = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CUES = "(?i)(?:mail|phone|tel|fon|card|karte|carte|tarjeta|address|password|passwort|passe|contraseña|token|secret|key|ip)[^A-Za-z0-9]{0,4}$"
ENDINGS = r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
ROUNDS = 12
VOTERS = ("format_vote", "list_vote", "context_vote")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second from the right counts double, less 9 if above 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    counted = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match of every pattern: id, copy (hash of the text), pattern, start and end (code points), found, before."""
    text = F.col("text")
    worth = {"email": text.contains("@"), "phone": text.contains("+")}
    found = [
        F.when(worth.get(kind, F.lit(True)) & text.rlike("@|[0-9]"), F.struct(
            F.lit(kind).alias("pattern"),
            F.transform(F.split(text, pattern, -1), lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(30)).alias("before"))).alias("gaps"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        )) for kind, pattern in PATTERNS.items()
    ]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matches = (
        rows.select("id", F.xxhash64("text").alias("copy"), F.explode(F.array(*found)).alias("m")).filter(F.size("m.found") > 0)
        .select("id", "copy", "m.pattern", F.posexplode(F.arrays_zip("m.gaps", "m.found")).alias("at", "x"))
        .select("id", "copy", "pattern", "at", "x.gaps.gap", "x.gaps.before", "x.found").filter(F.col("found").isNotNull())
        .dropDuplicates(["id", "copy", "pattern", "at"])
    )
    so_far = Window.partitionBy("id", "copy", "pattern").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).drop("at", "gap")


def _judged(spans: DataFrame) -> DataFrame:
    """``spans`` with kind, fixed (meets the fixed rules of its kind), and the votes: 1, 0 or null for none."""
    found, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    kind = F.when(F.col("pattern") != "other", F.col("pattern")).when(found.startswith("+"), "phone").when(found.rlike("^[0-9]+$"), "card").otherwise("secret")
    valid = (
        F.when(F.col("kind") == "ip", found.rlike(rf"^{BYTE_NUMBER}(?:\.{BYTE_NUMBER}){{3}}$"))
        .when(F.col("kind") == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .when(F.col("kind") == "secret", found.rlike("^(?:[0-9a-f]+|[0-9A-F]+|AKIA[0-9A-Z]{16})$")).otherwise(True)
    )
    listed = (
        F.when(F.col("kind") == "email", found.rlike(ENDINGS)).when(F.col("kind") == "ip", ~found.rlike(r"^(?:0|10|127|2[2-5][0-9])\."))
        .when(F.col("kind") == "card", found.rlike("^[3-6]") & (F.length(digits) >= 13))
        .when(F.col("kind") == "phone", found.rlike(r"^\+(?:1|33|34|44|49)[^0-9]"))
        .otherwise(F.length(found).isin(16, 18, 20, 32, 40, 64) | found.startswith("AKIA"))
    )
    context = F.when(F.col("before").rlike(CUES) | F.col("before").rlike("[=:] ?\"?$"), 1).when(F.col("before").rlike("[A-Za-z0-9]$"), 0)
    return (
        spans.withColumn("kind", kind).withColumn("format_vote", valid.cast("int")).withColumn("list_vote", listed.cast("int"))
        .withColumn("context_vote", context).withColumn("fixed", (F.col("pattern") != "other") & (F.col("format_vote") == 1))
        .withColumn("length_class", F.log2(F.length("found").cast("double")).cast("int").cast("string"))
        .withColumn("digit_class", (4 * F.length(digits) / F.length("found")).cast("int").cast("string"))
    )


def _chance(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability of personal data given the votes; rates: share of "yes" of a voter on true and on false spans."""

    def weight(side: int, start: float) -> Column:
        each = [F.when(F.col(v) == 1, r[side]).when(F.col(v) == 0, 1 - r[side]).otherwise(1.0) for v, r in rates.items()]
        return reduce(lambda a, b: a * b, each, F.lit(start))

    true, false = weight(0, prior), weight(1, 1 - prior)
    return true / (true + false)


def _reliabilities(patterns: DataFrame) -> Column:
    """Expectation-maximisation over the counts ``n`` of vote patterns; a job over a few rows in each round."""
    prior, rates = 0.5, {v: (0.8, 0.2) for v in VOTERS}
    for _ in range(ROUNDS):
        p = _chance(prior, rates)
        sums = [F.sum(F.col("n") * q * x).alias(f"{v}{side}{name}") for v in VOTERS for side, q in enumerate((p, 1 - p))
                for name, x in (("yes", F.coalesce(F.col(v), F.lit(0))), ("all", F.col(v).isNotNull().cast("int")))]
        got = patterns.agg(F.sum(F.col("n") * p).alias("true"), F.sum("n").alias("n"), *sums).first()
        if not got["n"]:
            break
        prior = (got["true"] + 1) / (got["n"] + 2)
        rates = {v: tuple((got[f"{v}{side}yes"] + 1) / (got[f"{v}{side}all"] + 2) for side in (0, 1)) for v in VOTERS}
    return _chance(prior, rates)


def _classifier(spans: DataFrame) -> Column:
    """Log odds that a span is personal data, from its kind, length and share of digits."""
    features = ("kind", "length_class", "digit_class")
    patterns = spans.groupBy(*features, *VOTERS).agg(F.count("*").alias("n")).checkpoint()  # bounded by the values of each column
    p = _reliabilities(patterns)
    named = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("f")
    table = patterns.select((F.col("n") * p).alias("true"), (F.col("n") * (1 - p)).alias("false"), named)
    counts = table.groupBy("f.feature", "f.value").agg(F.sum("true").alias("true"), F.sum("false").alias("false")).collect()
    true, false = (sum(r[side] for r in counts) / len(features) + 1 for side in ("true", "false"))
    odds = F.log(F.lit(true / false))
    for r in counts:
        ratio = ((r["true"] + 1) / true) / ((r["false"] + 1) / false)
        odds += F.when(F.col(r["feature"]) == r["value"], F.log(F.lit(ratio))).otherwise(0.0)
    return odds


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data: id, copy, kind, start, end (code points, end exclusive), fixed.

    ``fixed`` spans meet the rules for email, ip, card and phone; others are those that the classifier accepts and
    that overlap no fixed span. ``copy`` is the hash of the text, so rows that share an id keep their spans apart; equal
    rows have one set of spans. A null text is empty and has none.
    """
    spans = _judged(_spans(docs, id_col, text_col)).checkpoint()
    kept = spans.filter("fixed").select("id", "copy", "kind", "start", "end", "fixed")
    more = spans.filter("pattern = 'other'").filter(_classifier(spans) > 0).select("id", "copy", "kind", "start", "end", "fixed")
    whole = Window.partitionBy("id", "copy").orderBy("start", F.desc("fixed"), "end")
    before = F.max(F.when(F.col("fixed"), F.col("end"))).over(whole.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("fixed"), F.col("start"))).over(whole.rowsBetween(1, Window.unboundedFollowing))
    clear = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    return kept.unionByName(more).withColumn("clear", clear).filter("fixed or clear").drop("clear")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each of the ``documents``: counts by kind, all spans, and a checksum of the fixed ones.

    A row per document, in an empty table none. Documents that share an id or have none keep their own spans.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct(F.when(place > 0, place).otherwise(len(KINDS) + 1).alias("k"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("s"), "fixed")
    spans = find(docs).groupBy("id", "copy").agg(
        F.array_sort(F.collect_list(entry)).alias("all"), *[F.count(F.when(F.col("fixed") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: x["s"]), ",")
    none = F.array().cast(spans.schema["all"].dataType)
    own = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("own"))
    joined = own.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("copy")), "left").withColumn("all", F.coalesce("all", none))
    return joined.select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.filter("all", lambda x: x["fixed"])).cast("binary"), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))


def mask(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced as one. All rows stay, and texts without personal data stay as they are.
    """
    order = Window.partitionBy("id", "copy").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = find(docs, id_col, text_col).withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    merged = apart.withColumn("part", F.sum("new").over(order)).groupBy("id", "copy", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    spans = merged.groupBy(F.col("id").alias("_span_id"), F.col("copy").alias("_span_copy")).agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("_spans"))
    text = docs[text_col]
    joined = docs.join(spans, docs[id_col].eqNullSafe(F.col("_span_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_span_copy")), "left")
    last = F.element_at("_spans", -1)["end"]
    begin = lambda i: F.when(i > 0, F.element_at("_spans", F.greatest(i, F.lit(1)))["end"]).otherwise(0).cast("int")
    cut = F.transform("_spans", lambda s, i: F.concat(F.substr(text, begin(i) + 1, (s["start"] - begin(i)).cast("int")), F.lit("["), F.upper(s["kind"]), F.lit("]")))
    masked = F.when(F.col("_spans").isNull(), text).otherwise(F.concat(F.array_join(cut, ""), F.substr(text, (last + 1).cast("int"))))
    return joined.select(*[masked.alias(c) if c == text_col else docs[c] for c in docs.columns])
