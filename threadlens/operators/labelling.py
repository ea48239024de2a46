"""Labels for posts, learned from hand-labelled examples (multinomial naive Bayes).

The examples are a hand-made table, so the model is small: one row per
different word with its log-likelihood under each label.  Posts are scored by
joining their words to it, which Spark does as a broadcast join once it has
measured the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that stand for a text as a whole and carry the priors; no text has them.
# Every post has one of them, so there are several: none gathers all posts.
PRIORS = [f"#{i}" for i in range(64)]


@dataclass(frozen=True)
class LabelModel:
    """``words`` has a row per word: ``word`` and ``logs``, in the order of ``labels``."""

    labels: list[str]
    words: DataFrame


def text_words(text: Column | str) -> Column:
    """Maximal runs of letters or digits in the lower-cased text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), "")


def fit(examples: DataFrame, label: str, labels: list[str] | None = None) -> LabelModel:
    """Learn from ``text`` and ``label`` of the examples; rows with another label than ``labels`` are left out.

    Priors are label frequencies; word counts get add-one smoothing over the
    different words of all examples.  Without ``labels``, all that occur are learned.
    """
    rows = examples.where(F.col(label).isNotNull())
    if labels is not None:
        rows = rows.where(F.col(label).isin(labels))
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    names = sorted(sizes)
    if not names:
        raise ValueError(f"no example has a {label}")
    words = rows.select(F.col(label).alias("_l"), F.explode(text_words("text")).alias("word"))
    counts = words.groupBy("word").agg(*[F.count_if(F.col("_l") == F.lit(n)).alias(f"_{i}") for i, n in enumerate(names)])
    totals = counts.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(f"_{i}"), F.lit(0)) for i in range(len(names))]).first()
    logs = [F.log((F.col(f"_{i}") + 1) / F.lit(float(totals[i + 1] + totals[0]))) for i in range(len(names))]
    n = sum(sizes.values())
    prior = [math.log(sizes[x] / n) for x in names]
    priors = examples.sparkSession.createDataFrame([(word, prior) for word in PRIORS], "word string, logs array<double>")
    return LabelModel(names, counts.select("word", F.array(*logs).alias("logs")).unionByName(priors))


def classify(posts: DataFrame, model: LabelModel, keys: list[str]) -> DataFrame:
    """The likeliest label of each row's ``text``; returns ``keys`` (which identify a row) and ``label``.

    Words that no example has are ignored.  Scores within 1e-9 tie, and the
    alphabetically first label wins.
    """
    whole = F.concat(F.lit("#"), F.pmod(F.xxhash64(*keys), F.lit(len(PRIORS))).cast("string"))
    words = posts.select(*keys, F.explode(F.array_append(F.coalesce(text_words("text"), F.array().cast("array<string>")), whole)).alias("word"))
    scored = words.join(model.words, "word")
    n = len(model.labels)
    sums = scored.groupBy(*keys).agg(*[F.sum(F.col("logs")[i]).alias(f"_{i}") for i in range(n)])
    best = F.greatest(*[F.col(f"_{i}") for i in range(n)], F.lit(-math.inf))
    label = F.coalesce(*[F.when(F.col(f"_{i}") >= best - 1e-9, F.lit(name)) for i, name in enumerate(model.labels)])
    return sums.select(*keys, label.alias("label"))
