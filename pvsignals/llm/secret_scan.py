"""Secrets in texts: certain finds, and weak ones that count only beside their counterpart.

A credential often comes in parts: an identifier, a secret and an endpoint.  Assignments to
words like ``password``, long hexadecimal runs and ``AKIA`` identifiers are reported
wherever they stand.  A user name, an opaque mixed string or a URL proves nothing alone; it
is reported when at most ``scope`` characters lie between it and a complementary part, however
long either is.  That is an interval join of parts within a document.  It takes one pass in
order of position: of the parts that start before a weak part's end plus the scope, the
greatest end tells whether one reaches close enough, so a text with many parts never pairs
them all.

Spans count code points from 0, with the end excluded.  Defined results: a missing or empty
text has no spans; rows repeated in the input are reported once each; an empty table gives an
empty result.  Only the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pvsignals.plans.tables import new_run_dir

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LOGIN = r"""(?i:user(?:_?name)?|login|client_?id|account(?:_?name)?|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"""https?://[^\x20\x09-\x0D"'<>]+"""

#: kind: (pattern, role, whether it counts only beside a complementary part); in reporting order.
KINDS = {
    "assign": (ASSIGN, "secret", False),
    "access": (ACCESS, "identifier", False),
    "hex": (HEX, "secret", False),
    "login": (LOGIN, "identifier", True),
    "opaque": (OPAQUE, "secret", True),
    "endpoint": (ENDPOINT, "endpoint", True),
}
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}


def _pieces(text: Column, kind: str) -> Column:
    """For each match: the length of the text since the last match, its own length, and whether it counts."""
    pattern = KINDS[kind][0]
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind == "assign":  # a short value is no secret, but its match still uses up the text
        counts = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda value: F.length(value) >= 6)
    else:
        counts = F.transform(matches, lambda _: F.lit(True))
    found = F.zip_with(
        F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("width"))),
        counts,
        lambda piece, ok: F.struct(F.lit(kind).alias("kind"), piece["gap"].alias("gap"), piece["width"].alias("width"), ok.alias("counts")),
    )
    return F.when(text.rlike(pattern), found)


def find_parts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document with its matches, each measured from the match before."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        *[_pieces(text, kind).alias(kind) for kind in KINDS],
    )


def place_parts(found: DataFrame) -> DataFrame:
    """One row per match that counts: row, kind, its order, role, weak, start and end."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    role = F.create_map(*[F.lit(x) for k, (_, r, _) in KINDS.items() for x in (k, r)])
    weak = F.col("kind").isin([k for k, (_, _, w) in KINDS.items() if w])
    nothing = F.array().cast("array<struct<kind:string,gap:int,width:int,counts:boolean>>")
    # Kinds are placed one by one: matches of different kinds may overlap.
    parts = found.select("row", F.explode(F.array(*[F.coalesce(k, nothing) for k in KINDS])).alias("pieces")).select(
        "row", F.posexplode("pieces").alias("at", "piece")
    ).select("row", "at", "piece.*")
    upto = W.partitionBy("row", "kind").orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow)
    end = F.sum(F.col("gap").cast("long") + F.col("width")).over(upto)
    return (
        parts.withColumn("end", end)
        .filter("counts")
        .select("row", "kind", order[F.col("kind")].alias("order"), role[F.col("kind")].alias("role"), weak.alias("weak"), (F.col("end") - F.col("width")).alias("start"), "end")
    )


def link_parts(parts: DataFrame, scope: int = 200) -> DataFrame:
    """The certain parts, and the weak ones with at most ``scope`` characters between them and a complementary part."""
    starts = F.struct(F.col("start").alias("at"), F.lit(False).alias("asks"))
    asks = F.struct((F.col("end") + scope).alias("at"), F.lit(True).alias("asks"))
    upto = W.partitionBy("row").orderBy("at").rangeBetween(W.unboundedPreceding, W.currentRow)
    reach = {role: F.max(F.when(F.col("role") == role, F.col("end"))).over(upto).alias(f"{role}_end") for role in COMPLEMENTS}
    near = F.lit(False)
    for role, others in COMPLEMENTS.items():
        for other in others:
            near |= (F.col("role") == role) & (F.col(f"{other}_end") >= F.col("start") - scope)
    return (
        parts.select("*", F.explode(F.when(F.col("weak"), F.array(starts, asks)).otherwise(F.array(starts))).alias("moment"))
        .select("row", "kind", "order", "role", "weak", "start", "end", "moment.*")
        .select("*", *reach.values())
        .filter(F.when(F.col("asks"), near).otherwise(~F.col("weak")))
        .select("row", "kind", "order", "start", "end")
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: counts and digest of the certain spans, and all reported spans.

    The matches are written once, as small rows without the texts, and then placed, linked
    and gathered.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "secret-parts")
    find_parts(docs, id_col, text_col).write.parquet(path)
    found = spark.read.parquet(path)
    spans = link_parts(place_parts(found), scope)
    span = F.struct("start", "order", F.concat_ws(":", "kind", "start", "end").alias("span"))
    certain = F.col("order") < 3
    gathered = spans.groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.collect_list(F.when(certain, span)).alias("certain"),
        F.collect_list(span).alias("all"),
    )
    text = F.coalesce(_joined(F.col("certain")), F.lit(""))
    return (
        found.select("row", "id")
        .join(gathered, "row", "left")
        .select(
            F.col("id").alias(id_col),
            *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
            F.sha2(text, 256).alias("base_sha256"),
            F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"),
        )
    )
