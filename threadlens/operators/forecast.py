"""Forecast of daily keyword mentions: a robust level times a weekday profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, weekday
from threadlens.functions.text import mentions
from threadlens.session import cut_lineage

DAY = "created_date"
# A weekday's ratio is drawn towards 1 as if this many ordinary weeks had been seen too.
ORDINARY_WEEKS = 2


def daily_mentions(posts: DataFrame, keyword: str) -> DataFrame:
    """Distinct posts mentioning the keyword per valid creation day."""
    m = posts.where(mentions("text", keyword)).select(created_date("created_at").alias(DAY), "id")
    return m.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(F.count_distinct("id").alias("n_posts"))


def fit_and_forecast(series: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast ``horizon`` days after the last day of a daily series (created_date, n_posts).

    Mention counts are bursty (a viral day can triple the volume), so the
    model is robust rather than least-squares: the level is the median of
    all observed days and each weekday gets the median ratio of
    its days to that level, drawn towards 1 while few weeks are known.  The band spans the 10th to 90th percentile of
    the observed ratio of actual to fitted values.  All statistics are Spark
    aggregates over the daily series; only a few numbers reach the driver.
    Returns forecast_date, weekday, n_posts_forecast, lower and upper.
    """
    s = series.select(DAY, F.col("n_posts").cast("double").alias("y"))
    last = s.agg(F.max(DAY).alias("d1")).first()["d1"]
    if last is None:
        return s.sparkSession.createDataFrame([], "forecast_date date, weekday string, n_posts_forecast double, lower double, upper double")
    history = s.withColumn("weekday", weekday(DAY))
    level = history.agg(F.percentile_approx("y", 0.5, 10000).alias("m")).first()["m"] or 0.0
    ratio = F.col("y") / F.lit(level if level > 0 else 1.0)
    weeks = F.count(F.lit(1))
    usual = (F.percentile_approx(ratio, 0.5, 10000) * weeks + ORDINARY_WEEKS) / (weeks + ORDINARY_WEEKS)
    profile = history.groupBy("weekday").agg(usual.alias("f"))
    fitted = history.join(profile, "weekday").select((F.col("y") / F.greatest(F.col("f") * F.lit(level), F.lit(1e-9))).alias("r"))
    q = fitted.agg(F.percentile_approx("r", [0.1, 0.9], 10000).alias("q")).first()["q"] or [1.0, 1.0]
    days = s.sparkSession.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date"))
    out = days.withColumn("weekday", weekday("forecast_date")).join(profile, "weekday", "left")
    pred = F.lit(level) * F.coalesce(F.col("f"), F.lit(1.0))
    return out.select(
        "forecast_date",
        "weekday",
        pred.alias("n_posts_forecast"),
        (pred * F.lit(min(q[0], 1.0))).alias("lower"),
        (pred * F.lit(max(q[1], 1.0))).alias("upper"),
    )


def mention_volume_forecast(posts: DataFrame, keyword: str, horizon: int = 7) -> DataFrame:
    """Next ``horizon`` days of keyword mentions forecast from the observed history."""
    return fit_and_forecast(cut_lineage(daily_mentions(posts, keyword)), horizon)
