"""Secret scan with linking of multipart credentials, in DataFrame operations only.

A credential often comes in parts: an access identifier, a secret, an endpoint.
Strong patterns are reported wherever they stand. Weak ones (a login name, a bare
key, an address) mean little alone; an interval join of all parts within a scope
reports them only where their complement stands close by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.common import read_table

#: Parts at most this many characters apart belong together.
SCOPE = 200
REDACTED = "[redacted]"


@dataclass(frozen=True)
class Part:
    """``role`` says what it is in a credential; ``needs`` what must stand close by for it to count.

    ``hints``: texts with none of them cannot match. ``group``, ``shortest``: a
    match counts only if that group has so many characters.
    """

    name: str
    pattern: str
    role: str
    needs: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()
    group: int = 0
    shortest: int = 1


ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
PARTS = (
    Part("assign", rf"(?i:(password|passwd|secret|token|api_?key)){ASSIGNED}([A-Za-z0-9+/_.=-]+)", "secret",
         hints=("=", ":"), group=2, shortest=12),
    Part("access", r"AKIA[A-Z0-9]{14,}", "identifier", hints=("AKIA",)),
    Part("hex", r"[0-9a-f]{16,}", "other"),
    Part("login", rf"(?i:\b(access_?key_?id|client_?id|user_?name|login)){ASSIGNED}([A-Za-z0-9@_.-]+)", "identifier",
         needs=("secret",), hints=("=", ":"), group=2, shortest=3),
    Part("bare_key", r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_.=-])", "secret",
         needs=("identifier",), hints=("=", ":", "AKIA")),
    Part("endpoint", r"""(?:https?|s3|ftp|jdbc:[a-z]+)://[^\s"'<>]+""", "endpoint",
         needs=("identifier", "secret"), hints=("://",)),
)
BASE = ("assign", "access", "hex")


def _matches(part: Part) -> Column:
    found = F.regexp_extract_all("text", F.lit(part.pattern), F.lit(0))
    if not part.hints:
        return found
    possible = F.contains("text", F.lit(part.hints[0]))
    for hint in part.hints[1:]:
        possible = possible | F.contains("text", F.lit(hint))
    return F.when(possible, found)


def _by_part(value) -> Column:
    """``value(part)`` of the row's part, chosen by the column ``part``."""
    first, *rest = enumerate(PARTS)
    chosen = F.when(F.col("part") == first[0], value(first[1]))
    for k, part in rest:
        chosen = chosen.when(F.col("part") == k, value(part))
    return chosen


def find_parts(docs: DataFrame) -> DataFrame:
    """``(key, digest, part, start, end)`` of every match, in code points, leftmost and non-overlapping by part.

    ``docs`` has ``key``, ``digest`` (of the text) and ``text``. A match starts
    after the gaps and matches before it, whose lengths a window adds up.
    """
    found = F.array(*[F.struct(F.lit(k).alias("part"), _matches(p).alias("found")) for k, p in enumerate(PARTS)])
    rows = docs.select("key", "digest", "text", F.inline(F.filter(found, lambda x: F.size(x["found"]) > 0)))
    gaps = F.split("text", _by_part(lambda p: F.lit(p.pattern)), -1)
    # Rows that repeat a key and its text have the same matches.
    rows = rows.select("key", "digest", "part", F.arrays_zip(
        F.transform(gaps, lambda g: F.length(g)).alias("gap"), F.col("found").alias("found")).alias("both"))
    rows = rows.dropDuplicates(["key", "digest", "part"]).select("key", "digest", "part", F.posexplode("both").alias("n", "one"))
    rows = rows.select("key", "digest", "part", "n", F.col("one.gap").alias("gap"), F.col("one.found").alias("found")).where("found IS NOT NULL")
    before = Window.partitionBy("key", "digest", "part").orderBy("n")
    size = F.length("found").cast("long")
    rows = rows.withColumn("end", F.sum(F.col("gap") + size).over(before)).withColumn("start", F.col("end") - size)
    long_enough = _by_part(lambda p: F.length(F.regexp_extract("found", p.pattern, p.group)) >= p.shortest)
    return rows.where(long_enough).select("key", "digest", "part", "start", "end")


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The strong parts, and the weak ones whose complements stand within ``scope`` characters.

    An interval join: every part is listed in the cells of ``scope`` characters
    that it may reach, cells are matched by equality and distances checked. So a
    part meets only what stands around it, however long the text is.
    """
    role, needs = _by_part(lambda p: F.lit(p.role)), _by_part(lambda p: F.array(*map(F.lit, p.needs)).cast("array<string>"))
    weak = parts.withColumn("needs", needs).where(F.size("needs") > 0)
    weak = weak.withColumn("cell", F.explode(F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))))
    near = parts.select(F.col("key").alias("k"), F.col("digest").alias("d"), F.col("start").alias("from"), F.col("end").alias("to"), role.alias("role"))
    near = near.withColumn("c", F.explode(F.sequence(F.floor(F.col("from") / scope), F.floor(F.col("to") / scope))))
    close = ((F.col("key").eqNullSafe(F.col("k"))) & (F.col("digest") == F.col("d")) & (F.col("cell") == F.col("c"))
             & (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope) & F.array_contains("needs", F.col("role")))
    columns = ["key", "digest", "part", "start", "end"]
    linked = (weak.join(near, close).groupBy(*columns, "needs").agg(F.collect_set("role").alias("roles"))
              .where(F.size("roles") == F.size("needs")).select(columns))
    return parts.where(F.size(needs) == 0).unionByName(linked)


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``(key, digest, spans)``: one row for each row of ``docs``, its spans by start, then part.

    ``digest`` is ``xxhash64`` of the text. Spans are structs ``(start, part,
    name, end)`` in code points, end exclusive. Null and empty texts have none;
    rows that repeat a key are told apart by their text.
    """
    rows = _keyed(docs, key, text)
    spans = link_parts(find_parts(rows), scope).groupBy("key", "digest").agg(F.array_sort(F.collect_list(F.struct(
        "start", "part", _by_part(lambda p: F.lit(p.name)).alias("name"), "end"))).alias("spans"))
    spans = spans.select(F.col("key").alias("k"), F.col("digest").alias("d"), "spans")
    return (rows.select("key", "digest").join(spans, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left")
            .select(F.col("key").alias(key), "digest", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by a marker; other columns stay as they are.

    Null and empty texts stay; repeated rows are redacted alike.
    """
    spans = scan(docs, key, text).where(F.size("spans") > 0).dropDuplicates([key, "digest"])
    # Text is kept from the furthest end so far to the next start; what overlaps leaves one marker.
    state = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<a:bigint,b:bigint>>").alias("kept"))
    last = F.struct(F.lit(2**31 - 2).cast("long").alias("start"), F.lit(2**31 - 2).cast("long").alias("end"))
    kept = F.aggregate(
        F.concat(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(last)), state,
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"), F.when(
            (x["start"] >= s["end"]) | (F.size(s["kept"]) == 0),
            F.concat(s["kept"], F.array(F.struct(s["end"].alias("a"), F.greatest(x["start"], s["end"]).alias("b"))))).otherwise(s["kept"]).alias("kept")),
        lambda s: s["kept"])
    spans = spans.select(F.col(key).alias("key"), F.col("digest").alias("of"), kept.alias("kept"))
    body = docs[text]
    cleaned = F.array_join(F.transform(spans["kept"], lambda x: F.substring(body, (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int"))), REDACTED)
    joined = docs.join(spans, docs[key].eqNullSafe(spans["key"]) & (F.xxhash64(body) == spans["of"]), "left")
    return joined.select([F.when(spans["kept"].isNotNull(), cleaned).otherwise(body).alias(c) if c == text else docs[c] for c in docs.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the strong parts, their digest, and all spans."""
    def named(*names: str) -> Column:
        return F.filter("spans", lambda s: s["name"].isin(*names))

    counts = [F.size(named(name)).cast("long").alias(f"n_{name}") for name in BASE]
    return scan(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_joined(named(*BASE)).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
