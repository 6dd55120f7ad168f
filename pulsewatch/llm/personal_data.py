"""Find personal data by patterns and by the contexts in which it appears.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These seeds induce lexical patterns: the words in front of them.  Patterns and
the identifier-like strings they introduce form a graph that is scored in
turns.  A pattern is trusted by the share of its instances that are trusted,
an instance by any trusted pattern, until no further pattern becomes trusted.  Strings that only trusted patterns introduce
are reported too, whatever their shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import join_spans, text_spans
from pulsewatch.plans.common import materialize

KINDS = ("email", "ip", "card", "phone", "context")
#: A search that fails at the start of a run of word characters fails at every later start in it,
#: so matches begin at run starts or where the last match ended.  This keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: What may be an identifier: some letters at most, then digits with separators.
IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z]{0,4}[-/]?[0-9][A-Za-z0-9./-]{4,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the digits pass the Luhn check."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")
    worth = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _kind(spans: Column, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")
        ),
    )


def pattern_spans(text: Column) -> Column:
    """Spans of the four fixed patterns, by kind, then start."""
    between = lambda s, low, high: F.length(_digits(s["value"])).between(low, high)
    return F.concat(
        _kind(text_spans(text, EMAIL), "email"),
        _kind(F.filter(text_spans(text, IP), lambda s: s["value"].rlike(IP_PARTS)), "ip"),
        _kind(F.filter(text_spans(text, CARD), lambda s: between(s, 13, 19) & _luhn(s["value"])), "card"),
        _kind(F.filter(text_spans(text, PHONE), lambda s: between(s, 9, 15)), "phone"),
    )


def _context(text: Column, start: Column) -> Column:
    """The two words in front of a position, lower-cased, digits as 0; at a text's start fewer."""
    left = F.substring(text, F.greatest(F.lit(1), start - 39), F.least(start, F.lit(40)))
    return F.regexp_replace(F.lower(F.regexp_extract(left, r"(\S*\s*\S*[\s:=(<\x22']*)$", 1)), "[0-9]+", "0")


def find_personal_data(docs: DataFrame, min_support: int = 5, trust: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, base, spans``.

    ``base`` has the spans of the fixed patterns, ``spans`` also those that
    contexts add (kind ``context``).  A pattern needs ``min_support`` different
    instances and a share of ``trust`` trusted ones.  Null or empty text has no
    spans; repeated rows are judged separately but count once as evidence.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        text.alias("text"),
        pattern_spans(F.col("text")).alias("base"),
        _kind(text_spans(F.col("text"), IDENTIFIER), "context").alias("other"),
    )
    apart = F.filter("other", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    in_context = F.transform(
        F.concat("base", apart),
        lambda s: F.struct(s.alias("s"), _context(F.col("text"), s["start"]).alias("pattern"), F.xxhash64(s["value"]).alias("instance")),
    )
    found = materialize(spark, scanned.select("row", "doc_id", "base", in_context.alias("all")), "personal-data")

    seen = found.select("row", F.explode("all").alias("x")).select("row", "x.*").where(F.trim("pattern") != "")
    edges = materialize(
        spark,
        seen.groupBy("pattern", "instance").agg(F.max((F.col("s.kind") != "context").cast("double")).alias("seed")),
        "personal-data-graph",
    )
    scored, known = edges.withColumn("score", F.col("seed")), 0
    while True:
        patterns = materialize(
            spark,
            scored.groupBy("pattern")
            .agg(F.count(F.lit(1)).alias("support"), F.avg("score").alias("confidence"))
            .where((F.col("support") >= min_support) & (F.col("confidence") >= trust))
            .select("pattern"),
            "personal-data-patterns",
        )
        trusted = patterns.count()
        if trusted == known:  # trust is never withdrawn, so an equal number means the same patterns
            break
        known = trusted
        reached = edges.join(patterns, "pattern").select("instance").distinct().withColumn("reached", F.lit(1.0))
        scored = materialize(
            spark,
            edges.join(reached, "instance", "left").withColumn("score", F.greatest("seed", F.coalesce("reached", F.lit(0.0)))).drop("reached"),
            "personal-data-scores",
        )
    new = scored.where((F.col("seed") == 0) & (F.col("score") == 1)).select("pattern", "instance")
    added = (
        seen.where(F.col("s.kind") == "context")
        .join(new, ["pattern", "instance"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("s")).alias("added"))
    )
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    return found.select("row", "doc_id", "base").join(added, "row", "left").select("doc_id", "base", spans.alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed patterns' spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind) for kind in KINDS[:4]],
        F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
        join_spans(F.col("spans")).alias("spans"),
    )
