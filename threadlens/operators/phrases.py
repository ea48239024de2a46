"""Phrases in posts: mentions of a watch list, and what people newly talk about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date
from threadlens.operators.archive import latest_copy
from threadlens.operators.ranking import top_k_per_group


def words(text: Column | str) -> Column:
    """Runs of letters or digits in lower-cased text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), "")


def word_runs(found: Column, length: int) -> Column:
    """Distinct runs of ``length`` neighbouring words, joined by spaces."""
    starts = F.sequence(F.lit(1), F.size(found) - length + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice(found, i, length), " "))
    return F.when(F.size(found) >= length, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def watch_list(texts: DataFrame, lengths: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Every run of two or three words in the texts, as (phrase)."""
    found = texts.select(words("text").alias("words"))
    return found.select(F.explode(F.concat(*[word_runs(F.col("words"), n) for n in lengths])).alias("phrase")).distinct()


def phrase_mentions(archive: DataFrame, phrases: DataFrame) -> DataFrame:
    """How many posts mention each phrase, and how many people wrote them.

    ``phrases`` (phrase) holds words joined by one space, in lower case.  Each
    post is read once and cut into the word runs of all lengths on the list; an equality join
    finds those on the list, so the work doesn't grow with the list.
    """
    lengths = [r[0] for r in phrases.select(F.size(F.split("phrase", " "))).distinct().collect()]
    posts = latest_copy(archive.select("id", "author_id", "text", "archived_at")).select("author_id", words("text").alias("words"))
    runs = F.concat(F.array().cast("array<string>"), *[word_runs(F.col("words"), n) for n in lengths])
    said = posts.select("author_id", F.explode(runs).alias("phrase")).join(phrases.select("phrase").distinct(), "phrase")
    by_author = said.groupBy("phrase", "author_id").agg(F.count(F.lit(1)).alias("n"))
    counts = by_author.groupBy("phrase").agg(F.sum("n").alias("n_posts"), F.count("author_id").alias("n_authors"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return phrases.select("phrase").distinct().join(counts, "phrase", "left").select("phrase", zero("n_posts"), zero("n_authors"))


def trending_phrases(posts: DataFrame, days: int = 7, least: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` pairs of words of each day that are used far more often than in the ``days`` before.

    The score is the log-likelihood ratio of the two rates.  A phrase that no
    day uses in ``least`` posts can't qualify and is dropped before days are compared.
    """
    day = created_date("created_at")
    once = posts.groupBy("id").agg(F.max(F.struct("process_date", "text")).alias("p"), F.min(day).alias("day")).where("day is not null")
    # Words get a column of their own: inside the runs a text would be split again for each of its words.
    split = once.select("day", words("p.text").alias("words"))
    pairs = split.select("day", F.explode(word_runs(F.col("words"), 2)).alias("phrase")).groupBy("day", "phrase").agg(F.count(F.lit(1)).alias("a"))
    number = F.unix_date("day")
    before = lambda *keys: Window.partitionBy(*keys).orderBy(number).rangeBetween(-days, -1)
    history = Window.partitionBy("phrase")
    counts = pairs.withColumn("most", F.max("a").over(history)).where(F.col("most") >= least)
    counts = counts.withColumn("b", F.coalesce(F.sum("a").over(before("phrase")), F.lit(0))).where(F.col("a") >= least)
    # One row per day.
    totals = once.groupBy("day").agg(F.count(F.lit(1)).alias("n")).withColumn("m", F.sum("n").over(before()))
    both = counts.join(totals.where("m > 0"), "day").where(F.col("a") * F.col("m") > F.col("b") * F.col("n"))

    a, b, n, m = (F.col(c).cast("double") for c in "abnm")
    total, with_phrase = n + m, a + b
    cell = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)
    without = total - with_phrase
    score = 2 * (cell(a, n, with_phrase) + cell(b, m, with_phrase) + cell(n - a, n, without) + cell(m - b, m, without))
    scored = both.select("day", "phrase", "a", "b", score.alias("score"))
    ranked = top_k_per_group(scored, ["day"], [F.round("score", 9).desc(), F.col("phrase")], k, spread_by=["phrase"])
    return ranked.select(F.col("day").alias("created_date"), "rank", "phrase", F.col("a").alias("n_posts"), F.col("b").alias("n_before"), "score")
