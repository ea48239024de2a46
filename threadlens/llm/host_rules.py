"""Quality rules for documents and for the hosts they come from.

Each text is measured once.  Hard rules reject a document by itself.  Soft
rules (many symbols, repeated lines, odd word lengths) are weak evidence
about one document, but their failures per host tell how a host writes: the
failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to them, and on a host judged bad a soft failure is enough to reject.
Clean documents of a bad host stay.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.common import broadcast_within, hash64, unused_name
from threadlens.session import cut_lineage

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW = 5
MAX_HOSTS_BROADCAST = 500_000


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """``MEASURES`` of a whole text; NULL has no words.

    Words are what white space parts.  n_repeat_words counts the words inside
    five-word windows that occur twice or more.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    inside = data.translate(None, SPACES)
    chars = len(inside) if inside.isascii() else int(np.count_nonzero(np.frombuffer(inside, np.uint8) & 0xC0 != 0x80))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = 0
    if n > WINDOW:
        h = np.array(hash64(words), np.uint64)
        w = np.zeros(n - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            w = (w ^ h[k : n - WINDOW + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            w ^= w >> np.uint64(29)
        order = np.argsort(w, kind="stable")
        same = w[order[1:]] == w[order[:-1]]
        if same.any():
            again = np.zeros(len(w), bool)
            again[order[1:][same]] = True
            again[order[:-1][same]] = True
            edge = np.zeros(n + 1, np.int64)
            at = np.flatnonzero(again)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(edge[:-1])))
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def with_measures(documents: DataFrame, column: str) -> DataFrame:
    """``documents`` with one struct column more, holding ``MEASURES`` of ``text``."""
    text = documents.columns.index("text")
    kind = pa.struct([(m, pa.int64()) for m in MEASURES])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [dict(zip(MEASURES, measure(t), strict=True)) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, column])

    measures = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    schema = T.StructType([*documents.schema.fields, T.StructField(column, measures)])
    return documents.mapInArrow(work, schema)


def fails_hard(m: Column) -> Column:
    """Too short, or more than a fifth of the words repeated in windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def fails_soft(m: Column) -> Column:
    """Weak signs of junk: symbols for a tenth of the words, three repeated lines, or odd word lengths."""
    mean = m["word_chars"] / F.greatest(m["n_words"], F.lit(1))
    return (10 * m["n_symbols"] > m["n_words"]) | (m["n_dup_lines"] >= 3) | ~mean.between(2.5, 14)


def fit_prior(hosts: DataFrame, rounds: int = 20) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior, from n_docs and n_failed of every host.

    With a correlation r between documents of one host, the rate of a host of
    n documents has the variance m (1 - m) (r + (1 - r) / n).  Hosts count by
    the inverse of that, so a host of one document counts less than a large
    one, but no host outweighs the others by its size alone.  As these weights
    depend on r, they and r are computed in turns until r settles; the prior
    weighs 1 / r - 1 documents, from 1 to 1000.  If the counts say nothing about
    r (no host has two documents, or all documents agree), it weighs ten.
    """
    n, rate = F.col("n_docs"), F.col("n_failed") / F.col("n_docs")
    mean, r = 0.1, 0.1
    for _ in range(rounds):
        w = n / (1 + (n - 1) * r)
        terms = {"w": w, "wp": w * rate, "wpp": w * rate * rate, "ww": w * w, "w_n": w / n, "ww_n": w * w / n}
        s = hosts.agg(*[F.sum(x).alias(name) for name, x in terms.items()]).first()
        if not s["w"]:
            return mean, 10.0
        mean = s["wp"] / s["w"]
        # The weighted squares are expected to be m (1 - m) (r * between + (1 - r) * chance).
        squares = s["wpp"] - s["w"] * mean * mean
        between, chance = s["w"] - s["ww"] / s["w"], s["w_n"] - s["ww_n"] / s["w"]
        if between - chance < 1e-9 * s["w"] or not 1e-9 < mean < 1 - 1e-9:
            return min(max(mean, 0.001), 0.999), 10.0
        old, r = r, min(max((squares / (mean * (1 - mean)) - chance) / (between - chance), 1 / 1001), 0.5)
        if abs(r - old) < 1e-4:
            break
    return min(max(mean, 0.001), 0.999), 1 / r - 1


def host_rates(failures: DataFrame) -> DataFrame:
    """Shrunken failure rate per host from (host, failed): host, n_docs, n_failed, rate.

    The prior is a beta distribution fitted to the counts of all hosts by
    beta-binomial moments: what the rates of small hosts vary by chance is not
    taken for a difference between hosts.  See ``fit_prior``.
    """
    hosts = cut_lineage(failures.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    mean, weight = fit_prior(hosts)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge(documents: DataFrame, bad_rate: float = 0.5) -> DataFrame:
    """``documents`` with a struct column ``rules``: the measures, host_rate, failed_hard and kept.

    ``source`` names the host; documents without one share a host.  An
    existing column ``rules`` gets in the way of none: the new one is last and
    takes underscores in front until its name is free.
    """
    name, host, rate = (unused_name(documents, n) for n in ("rules", "rules_host", "rules_rate"))
    of = lambda df: F.coalesce(df["source"].cast("string"), F.lit(""))
    seen = with_measures(documents.select("source", "text"), "m")
    hosts = host_rates(seen.select(of(seen).alias("host"), (fails_hard(F.col("m")) | fails_soft(F.col("m"))).alias("failed")))
    hosts = broadcast_within(hosts.select(F.col("host").alias(host), F.col("rate").alias(rate)), MAX_HOSTS_BROADCAST)
    measured = with_measures(documents, name)
    joined = measured.join(hosts, of(measured) == F.col(host), "left")
    m = F.col(name)
    hard = fails_hard(m)
    rules = F.struct(*[m[x].alias(x) for x in MEASURES], F.col(rate).alias("host_rate"), hard.alias("failed_hard"), (~hard & ~((F.col(rate) > bad_rate) & fails_soft(m))).alias("kept"))
    return joined.select(*documents.columns, rules.alias(name))


def passing(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    judged = judge(documents)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*documents.columns)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
