"""Secrets in texts, and weak signs of them that count only where the parts of a credential stand together.

Assignments to words like "token", cloud access identifiers and long hexadecimal strings count by themselves. A login, a
bare key or a service's address says little alone. Such a part is reported where one that completes it begins within SCOPE
code points: the parts are joined by intervals of the text. Only built-in SQL functions run, and texts are read once: what
goes on is the place of each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflux.session import checkpoint_ready

SCOPE = 200

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which they are listed: pattern, the group whose length counts, and its least length.
STRONG = {
    "assign": (rf"((?i:password|passwd|secret|token|api_?key)){_VALUE}", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "login": (rf"(?<![A-Za-z0-9])((?i:user|username|login|client_id|account)){_VALUE}", 2, 3),
    "key": (r"(?<![A-Za-z0-9+/=_.-])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "pass": (r"(?<![A-Za-z0-9])((?i:password|passwd|pwd|pass))[\"']?\x20*[:=]\x20*[\"']?([^\x20\x09-\x0D\"']{4,11})(?![^\x20\x09-\x0D\"'])", 2, 4),
    "endpoint": (r"(?:https?|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\x20\x09-\x0D\"'<>]+", 0, 8),
}
#: Which kinds complete a weak one.
COMPLETED_BY = {"login": ["assign", "key", "pass"], "key": ["access", "login", "endpoint"], "pass": ["login", "endpoint"], "endpoint": ["assign", "key", "pass"]}
_ORDER = [*STRONG, *WEAK]


def _parts(text: Column, kind: str) -> Column:
    """For each match: its kind, the length of the text since the last one, its own length, and whether it is long enough."""
    pattern, group, least = (STRONG | WEAK)[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    part = F.zip_with(F.arrays_zip(whole.alias("whole"), value.alias("value")), F.slice(F.split(text, pattern, -1), 1, F.size(whole)), lambda m, gap: F.struct(
        F.lit(_ORDER.index(kind)).alias("kind"), F.char_length(gap).alias("gap"), F.char_length(m["whole"]).alias("length"), (F.char_length(m["value"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), part).otherwise(F.array().cast("array<struct<kind:int,gap:int,length:int,counts:boolean>>"))


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that a complementary one completes within SCOPE."""
    completes = F.array(*(F.array(*(F.lit(_ORDER.index(k)) for k, by in COMPLETED_BY.items() if x in by)).cast("array<int>") for x in _ORDER))
    weak = parts.where(F.col("kind") >= len(STRONG)).withColumn("bin", F.floor(F.col("start") / SCOPE))
    near = parts.select("row", F.explode(completes[F.col("kind")]).alias("kind"), F.col("start").alias("its_start"))
    near = near.withColumn("bin", F.explode(F.array(*(F.floor(F.col("its_start") / SCOPE) + i for i in (-1, 0, 1)))))
    return weak.join(near, (weak["row"] == near["row"]) & (weak["kind"] == near["kind"]) & (weak["bin"] == near["bin"]) & (F.abs(F.col("start") - F.col("its_start")) <= SCOPE), "left_semi").drop("bin")


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`spans` of every document: an array of (start, end, kind), in code points with the end exclusive.

    They are ordered by start, then as the kinds are listed, strong ones first. Matches of one kind don't overlap; one that
    is too short is dropped with the text it took. Null and empty texts have no spans. Repeated rows are searched one by
    one. Other columns are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    body = F.coalesce(docs[text], F.lit(""))
    found = docs.select(docs[id_column].alias("id"), F.monotonically_increasing_id().alias("row"), F.concat(*(_parts(body, k) for k in _ORDER)).alias("parts")).checkpoint()
    each = found.where(F.size("parts") > 0).select("row", F.posexplode("parts").alias("at", "part")).select("row", "at", "part.*")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("at"))
    each = each.withColumn("end", end.cast("int")).where("counts").select("row", (F.col("end") - F.col("length")).alias("start"), "end", "kind").checkpoint()
    kept = each.where(F.col("kind") < len(STRONG)).unionByName(_linked(each))
    spans = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    names = F.array(*map(F.lit, _ORDER))
    named = F.transform(F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind")))
    return found.join(spans, "row", "left").select(F.col("id").alias(id_column), named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of its spans, which are ordered by start and may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out"))

    return F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
