"""Benchmark decontamination: find benchmark passages inside training documents.

The benchmark's word windows are hashed and broadcast; one pass over the
documents hashes the window at every word and looks it up.  Equal hashes are
confirmed on the words themselves.  All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import unused_name, words
from threadlens.session import cut_lineage


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the benchmark: h, gram (the words), items (ids of the items that hold it).

    An item with fewer words than ``window`` is one window; one without
    words has none.  Items without an id are looked for as well, under the
    empty id.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    grams = items.where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("at")).select("item", F.slice("w", F.col("at"), window).alias("gram"))
    grams = grams.groupBy("gram").agg(F.collect_set("item").alias("items"))
    return grams.select(F.xxhash64(F.transform("gram", lambda x: F.xxhash64(x))).alias("h"), "gram", "items")


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_broadcast: int = 1_000_000) -> DataFrame:
    """Benchmark passages in every document.

    Returns one row per document: doc_id, text_key (hash of the text),
    n_words, n_hit (words inside an occurrence of a benchmark window),
    items (sorted ids of the items with an occurring window) and passages
    (start, end in words from 0, end exclusive).  A NULL text has no words.
    Rows that repeat both id and text give one row.

    Up to ``max_broadcast`` windows are broadcast; a larger benchmark is
    joined by a shuffle on the window instead.
    """
    grams = cut_lineage(benchmark_windows(benchmark, window))
    lengths = sorted(r[0] for r in grams.select(F.size("gram")).distinct().collect()) or [window]
    small = grams.limit(max_broadcast + 1).count() <= max_broadcast
    k = len(lengths)

    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    docs = docs.select("doc_id", "text_key", "w", F.transform("w", lambda x: F.xxhash64(x)).alias("wh"), F.size("w").alias("n_words"))
    # Row -1 of each document stands for the document itself, so that documents without a hit stay.
    spots = docs.select("*", F.explode(F.sequence(F.lit(-1), F.col("n_words") * k - 1)).alias("t"))
    length = F.lit(lengths[0]) if k == 1 else F.element_at(F.array(*map(F.lit, lengths)), F.pmod("t", F.lit(k)) + 1)
    spots = spots.withColumn("at", F.floor(F.col("t") / k).cast("int") if k > 1 else F.col("t")).withColumn("len", length)
    inside = (F.col("t") >= 0) & (F.col("at") + F.col("len") <= F.col("n_words"))
    if small:
        spots = spots.withColumn("dh", F.when(inside, F.xxhash64(F.slice("wh", F.greatest(F.col("at"), F.lit(0)) + 1, F.col("len")))))
        same = (F.col("dh") == F.col("h")) & (F.slice("w", F.greatest(F.col("at"), F.lit(0)) + 1, F.col("len")) == F.col("gram"))
        found = spots.join(F.broadcast(grams), same, "left")
    else:
        # Only the window travels, not the document; rows without one are spread by their own hash.
        spots = spots.where(inside | (F.col("t") < 0)).select(
            "doc_id", "text_key", "n_words", "t", "at", "len", F.when(inside, F.slice("w", F.col("at") + 1, F.col("len"))).otherwise(F.array(F.concat_ws(" ", "text_key", "doc_id"))).alias("gram")
        )
        found = spots.join(grams.drop("h"), "gram", "left")
    found = found.where((F.col("t") < 0) | F.col("items").isNotNull())
    hit = F.when(F.col("t") >= 0, F.struct(F.col("at").alias("start"), (F.col("at") + F.col("len")).alias("end")))
    per_doc = found.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(hit)).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("t") >= 0, F.col("items")))))).alias("items"),
    )
    covered = F.aggregate(
        "passages",
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, p: F.struct(
            F.greatest(a["upto"], p["end"]).alias("upto"),
            (a["n"] + F.greatest(p["end"] - F.greatest(a["upto"], p["start"]), F.lit(0))).alias("n"),
        ),
    )["n"]
    return per_doc.select("doc_id", "text_key", "n_words", covered.alias("n_hit"), "items", "passages")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, min_words: int = 5) -> DataFrame:
    """The documents that benchmark passages don't contaminate, with all their columns.

    One passage of at least ``min_words`` words is enough to drop a document.
    Shorter ones, which are whole items such as "yes", also stand in clean
    texts; they count only if passages make up a third of the document's words or more.
    """
    found = find_passages(documents, benchmark, window)
    long = F.exists("passages", lambda p: p["end"] - p["start"] >= min(min_words, window))
    own_id, own_key = unused_name(documents, "_found_id"), unused_name(documents, "_found_key")
    bad = found.where(long | ((F.col("n_hit") > 0) & (3 * F.col("n_hit") >= F.col("n_words")))).select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key))
    same = documents["doc_id"].eqNullSafe(F.col(own_id)) & (F.xxhash64(documents["text"]) == F.col(own_key))
    return documents.join(bad, same, "left_anti")
