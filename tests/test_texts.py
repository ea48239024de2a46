"""Text jobs on small invented posts, and the forecast on held-out days."""

import datetime as dt
import os

from conftest import data_dir
from pyspark.sql import functions as F

from threadlens.operators import forecast, phrases, similarity

SCHEMA = "id string, author_id string, text string, created_at string, process_date date"
D = dt.date(2024, 5, 1)


def _df(spark, rows):
    return spark.createDataFrame([(str(i), a, t, "2024-05-01T10:00:00Z", D) for i, (a, t) in enumerate(rows)], SCHEMA)


def test_forecast_beats_flat_mean_on_held_out_week(spark):
    posts = spark.read.parquet(os.path.join(data_dir(), "sf0.1", "silver_tweet.parquet"))
    series = forecast.daily_mentions(posts, "novaloom")
    last = series.agg(F.max("created_date")).first()[0]
    cut = last - dt.timedelta(days=7)
    train = series.where(F.col("created_date") <= F.lit(cut))
    held = {r[0]: r[1] for r in series.where(F.col("created_date") > F.lit(cut)).collect()}
    pred = {r["forecast_date"]: r["n_posts_forecast"] for r in forecast.fit_and_forecast(train, 7).collect()}
    assert set(held) <= set(pred)
    mean = train.agg(F.avg("n_posts")).first()[0]
    err = sum(abs(pred[d] - v) for d, v in held.items())
    flat = sum(abs(mean - v) for v in held.values())
    assert err < flat


def test_forecast_follows_the_week_and_ignores_a_viral_day(spark):
    # Invented: quiet weekends for half a year, and one day with fifty times the posts.
    start = dt.date(2024, 1, 1)
    usual = lambda day: 40 if day.weekday() >= 5 else 100
    days = [start + dt.timedelta(days=i) for i in range(7 * 26)]
    rows = [(day, 5000 if i == 100 else usual(day)) for i, day in enumerate(days)]
    got = forecast.fit_and_forecast(spark.createDataFrame(rows, "created_date date, n_posts long"), 7).collect()
    assert [r["forecast_date"] for r in sorted(got)] == [days[-1] + dt.timedelta(days=i) for i in range(1, 8)]
    for r in got:
        assert abs(r["n_posts_forecast"] - usual(r["forecast_date"])) < 0.12 * usual(r["forecast_date"])
        assert r["lower"] <= r["n_posts_forecast"] <= r["upper"] < 150


def test_sets_of_shingles_are_not_broadcast(spark, capsys):
    sets = spark.createDataFrame([(i, [i, i + 1]) for i in range(9)], "class_id long, items array<long>")
    similarity.linked_sets(similarity.with_bands(sets, 4, 1).localCheckpoint(), 50.0).explain()
    assert "SortMergeJoin [class_id" in capsys.readouterr().out


def test_texts_are_split_once_for_all_their_phrases(spark, capsys):
    phrases.trending_phrases(_df(spark, [("1", "made up words")])).explain()
    runs = [x for x in capsys.readouterr().out.splitlines() if "Generate explode" in x]
    assert runs and not any("split(" in x for x in runs)
