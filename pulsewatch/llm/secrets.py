"""Find secrets in texts and tell live credentials from widely copied examples.

Patterns give labelled secrets.  Unlabelled opaque strings are ambiguous on
their own: sample keys from manuals look just like real ones.  Corpus-wide
spread separates them: a value held by several owners or in many different
documents is a copied example, a value in few documents of one owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import broadcast_if_small, join_spans, text_spans
from pulsewatch.plans.common import materialize

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"[A-Za-z0-9+/_=-]{24,}"


def _labelled(spans: Column, kind: str, value=lambda s: s["value"]) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            s["end"].alias("end"),
            F.sha2(value(s), 256).alias("hash"),
        ),
    )


def _key(*columns: str) -> Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\\0")) for c in columns])


def secret_candidates(text: Column) -> Column:
    """All candidate spans of a text, sorted by start and kind, with hashed values."""
    secret = lambda s: F.regexp_extract(s["value"], ASSIGN, 2)
    assign = F.filter(text_spans(text, ASSIGN), lambda s: F.length(secret(s)) >= 6)
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
    return F.array_sort(
        F.concat(
            _labelled(assign, "assign", secret),
            _labelled(text_spans(text, ACCESS), "access"),
            _labelled(text_spans(text, HEX), "hex"),
            _labelled(F.filter(text_spans(text, OPAQUE), mixed), "opaque"),
        )
    )


def find_secrets(docs: DataFrame, owner: str = "source", example_owners: int = 3, example_documents: int = 10) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text`` and the owner column).

    Returns ``doc_id, key, spans, base``: ``key`` identifies id and text; ``spans`` holds every secret as
    ``start, rank, kind, end, live``; ``base`` those found by a labelled
    pattern.  A value found at ``example_owners`` or more owners, or in
    ``example_documents`` or more different texts whoever owns them, is a
    copied example (``live = false``).  Opaque strings count as secrets only if live and if no
    labelled span overlaps them.  Null or empty text has no secrets; a null
    owner counts as one owner; repeated rows are judged separately.
    """
    spark = docs.sparkSession
    found = materialize(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _key("doc_id", "text").alias("key"),
            F.xxhash64("text").alias("document"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            secret_candidates(F.col("text")).alias("found"),
        ),
        "secret-candidates",
    )
    each = found.select("row", "document", "owner", F.explode("found").alias("c")).select("row", "document", "owner", "c.*")
    spread = each.groupBy("hash").agg(F.countDistinct("document").alias("documents"), F.countDistinct("owner").alias("owners"))
    judged = (
        each.join(spread, "hash")
        .withColumn("live", (F.col("owners") < example_owners) & (F.col("documents") < example_documents))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "live"))).alias("spans"))
    )
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    added = F.filter(
        F.filter("spans", lambda s: (s["kind"] == "opaque") & s["live"]),
        lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,live:boolean>>")
    return (
        found.select("row", "doc_id", "key")
        .join(judged, "row", "left")
        .withColumn("spans", F.coalesce("spans", none))
        .withColumn("base", base)
        .withColumn("spans", F.array_sort(F.concat("base", added)))
        .select("doc_id", "key", "spans", "base")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the labelled spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
        join_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def redact_live_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``mask``.

    Copied examples and all other columns stay as they are, and so does every
    row.  Spans are matched to rows by id and text, so rows that repeat an id
    with another text keep their own spans.
    """
    live = materialize(
        docs.sparkSession,
        find_secrets(docs)
        .select("key", F.filter("spans", lambda s: s["live"]).alias("live"))
        .where(F.size("live") > 0)
        .groupBy("key")
        .agg(F.first("live").alias("live")),
        "live-secrets",
    )
    keyed = docs.select(F.struct("*").alias("doc"), _key("doc_id", "text").alias("key"))
    text = F.col("doc.text")

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["pos"] + 1, F.greatest(F.lit(0), span["start"] - done["pos"]))
        inside = span["start"] < done["pos"]
        return F.struct(
            F.greatest(done["pos"], span["end"]).alias("pos"),
            F.when(inside, done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mask))).alias("out"),
        )

    start = F.struct(F.lit(0).alias("pos"), F.lit("").alias("out"))
    cleaned = F.aggregate("live", start, cut, lambda d: F.concat(d["out"], F.substring(text, d["pos"] + 1, F.length(text))))
    return (
        keyed.join(broadcast_if_small(live, 500_000), "key", "left")
        .withColumn("cleaned", F.when(F.col("live").isNull(), text).otherwise(cleaned))
        .select(*[F.col("cleaned").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
    )
