"""Secret scan: single secrets, and credentials whose parts lie apart from each other.

Some spans are secrets by themselves (an assignment to a secret's name, an
access key id, a long hexadecimal token).  Others are weak: a user name, a
bare key or an address is harmless alone.  Those are reported only if the
parts that complete them stand within ``scope`` characters, from the end of
one to the start of the other.  All of it is Spark SQL expressions; positions count code points from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import unused_name

# Kind, part of a credential, a string that every match contains (or None), pattern.
STRONG = [
    ("assign", "secret", r"[:=]", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", "identifier", "AKIA", r"AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", None, r"(?<![0-9a-f])[0-9a-f]{24,}"),
]
WEAK = [
    ("identifier", "identifier", r"[:=]", r"""(?i:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}"""),
    ("key", "secret", None, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}"),
    ("endpoint", "endpoint", "://", r"""[a-z][a-z0-9+.-]{1,15}://[^\x00-\x20"'<>]+"""),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
MIN_ASSIGNED = 6
PIECE = "array<struct<rank:int,i:int,step:int,size:int,keep:boolean>>"


def _pieces(text: Column, rank: int, hint: str | None, pattern: str, min_group: int = 0) -> Column:
    """The leftmost non-overlapping matches: how long each is, and how far it ends from the end of the one before.

    With ``min_group`` a match counts only if its first group has that many characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if min_group else found
    sizes = F.arrays_zip(F.transform(found, F.length).alias("size"), F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.length).alias("gap"), F.transform(groups, F.length).alias("group"))
    piece = lambda p, i: F.struct(F.lit(rank).alias("rank"), i.alias("i"), (p["gap"] + p["size"]).alias("step"), p["size"].alias("size"), (p["group"] >= min_group).alias("keep"))
    possible = text.rlike(pattern) if hint is None else (text.rlike(hint) & text.rlike(pattern)) if hint.startswith("[") else text.contains(hint)
    return F.when(possible, F.transform(sizes, piece)).otherwise(F.array().cast(PIECE))


def find_credentials(documents: DataFrame, scope: int = 400) -> DataFrame:
    """Secrets in every document: doc_id, text_key (hash of the text), spans.

    ``spans`` is an array of (start, kind, end, strong, free), by start and then in
    the order of ``KINDS``; ``free`` is where the secrets before it end.  A weak identifier or key is kept if at most
    ``scope`` characters part it from a part of the other sort, an endpoint if
    that holds for both.  A weak match that overlaps a strong one is not reported again.  A NULL text
    is empty.  Rows that repeat both id and text give one row.

    Matches become rows, and running sums and extremes over a document's rows place, compare and
    link them.  So the work grows with the number of matches, not with its square.
    """
    text = F.col("text")
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = F.concat(*[_pieces(text, i, hint, p, MIN_ASSIGNED if kind == "assign" else 0) for i, (kind, _, hint, p) in enumerate(STRONG + WEAK)])
    # The first row of each document, without a match, keeps documents that have none.
    rows = docs.select("doc_id", "text_key", F.explode(F.concat(F.array(F.lit(None).cast(PIECE[6:-1])), pieces)).alias("p")).select("doc_id", "text_key", "p.*")
    document = ["doc_id", "text_key"]
    rows = rows.repartition(*document)  # all windows below keep to it
    end = F.sum("step").over(Window.partitionBy(*document, "rank").orderBy("i"))
    rows = rows.dropDuplicates([*document, "rank", "i"]).withColumn("end", end.cast("int")).where("rank is null or keep").withColumn("start", F.col("end") - F.col("size"))

    # Of the parts that start no later the last end is the nearest, of those that start no earlier the first start.
    # Both frames only grow, so that a document with many parts takes one pass each way.
    one, start = Window.partitionBy(*document), F.col("start")
    before = one.orderBy(start.asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = one.orderBy(start.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    strong = F.col("rank") < len(STRONG)
    overlaps = (F.max(F.when(strong, F.col("end"))).over(before) > start) | (F.min(F.when(strong, start)).over(after) < F.col("end"))
    rows = rows.withColumn("overlaps", F.coalesce(overlaps, F.lit(False))).where(F.col("rank").isNull() | strong | ~F.col("overlaps"))

    part = F.element_at(F.array(*[F.lit(part) for _, part, *_ in STRONG + WEAK]), F.col("rank") + 1)

    def near(p: str) -> Column:
        last_end = F.max(F.when(part == p, F.col("end"))).over(before)
        next_start = F.min(F.when(part == p, start)).over(after)
        return F.coalesce(start - last_end <= scope, F.lit(False)) | F.coalesce(next_start - F.col("end") <= scope, F.lit(False))

    has = {p: near(p) for p in ("identifier", "secret")}
    linked = (
        F.when(strong, True)
        .when(part == "identifier", has["secret"])
        .when(part == "secret", has["identifier"])
        .when(part == "endpoint", has["secret"] & has["identifier"])
        .otherwise(False)
    )
    rows = rows.withColumn("linked", linked).where("rank is null or linked")
    free = F.coalesce(F.max("end").over(one.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("linked"), F.struct("start", "rank", "end", free.alias("free")))
    spans = rows.withColumn("span", span).groupBy(*document).agg(F.array_sort(F.collect_list("span")).alias("spans"))
    named = F.transform(
        "spans",
        lambda s: F.struct(
            s["start"].alias("start"),
            F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"),
            s["end"].alias("end"),
            (s["rank"] < len(STRONG)).alias("strong"),
            s["free"].alias("free"),
        ),
    )
    return spans.select(*document, named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(documents: DataFrame, scope: int = 400, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mask``; overlapping secrets become one."""
    found = find_credentials(documents.select("doc_id", "text"), scope).where(F.size("spans") > 0)
    own_id, own_key, own_spans = (unused_name(documents, name) for name in ("_secret_id", "_secret_key", "_secret_spans"))
    found = found.select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("spans").alias(own_spans))
    same = documents["doc_id"].eqNullSafe(F.col(own_id)) & (F.xxhash64(documents["text"]) == F.col(own_key))
    text, spans = documents["text"], F.col(own_spans)
    # Four bytes a character: cutting out a piece doesn't count characters from the start of the text.
    piece = lambda wide, begin, end: F.decode(F.substring(wide, begin * 4 + 1, (end - begin) * 4), "UTF-32")
    last = F.array_max(F.transform(spans, lambda s: s["end"]))

    def masked(wide: Column) -> Column:
        parts = F.transform(spans, lambda s: F.when(s["start"] >= s["free"], F.concat(piece(wide, s["free"], s["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), piece(wide, last, F.length(text)))

    # Handed on through an array, so that the text is encoded once and not for every piece.
    cut = F.get(F.transform(F.array(F.encode(text, "UTF-32")), masked), F.lit(0))
    changed = F.when(spans.isNull(), text).otherwise(cut)
    joined = documents.join(found, same, "left")
    return joined.select(*[changed.alias(c) if c.lower() == "text" else documents[c] for c in documents.columns])
