"""Column functions on small invented values."""

import datetime as dt

from pyspark.sql import functions as F

from threadlens.functions.dates import hour_of, hour_slice, iso_instant, run_dates_of, window_end, window_start
from threadlens.functions.text import mention_form_patterns, normalise_text


def test_instants_and_hours(spark):
    df = spark.createDataFrame(
        [("2024-05-03T23:30:00.000Z",), ("2024-05-03T23:30:00Z",), ("2024-05-03 23:30:00",), ("2024-02-30T01:00:00Z",), ("yesterday",)],
        "s string",
    )
    got = [(r[0], r[1]) for r in df.select(iso_instant("s"), hour_of(iso_instant("s"))).collect()]
    t = dt.datetime(2024, 5, 3, 23, 30)
    assert got == [(t, t.replace(minute=0)), (t, t.replace(minute=0)), (None, None), (None, None), (None, None)]


def test_run_windows_and_slices(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 3, 22, 0),), (dt.datetime(2024, 5, 3, 21, 59, 59),)], "t timestamp_ntz")
    rows = df.select("t", F.explode(run_dates_of("t")).alias("d")).select(
        "t", "d", window_start("d").alias("s"), window_end("d").alias("e"), hour_slice("t", "d").alias("k")
    ).collect()
    for r in rows:
        assert r["s"] <= r["t"] < r["e"]
        assert 0 <= r["k"] <= 47
    assert sorted((r["t"].hour, r["d"].day, r["k"]) for r in rows) == [(21, 3, 47), (21, 4, 23), (22, 4, 24), (22, 5, 0)]


def test_mention_forms(spark):
    # Invented post texts exercising each way of writing the keyword.
    texts = ["@Acme hi", "#acme!", "ACME, again", "@acme and #acme", "acmecorp", "x@acme_", "(acme)"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    pats = mention_form_patterns("acme")
    low = F.lower("text")
    got = {r["text"]: tuple(f for f in pats if r[f]) for r in df.select("text", *[low.rlike(p).alias(f) for f, p in pats.items()]).collect()}
    assert got == {
        "@Acme hi": ("handle",),
        "#acme!": ("hashtag",),
        "ACME, again": ("plain",),
        "@acme and #acme": ("handle", "hashtag"),
        "acmecorp": (),
        "x@acme_": (),
        "(acme)": ("plain",),
    }


def test_normalised_text(spark):
    df = spark.createDataFrame([("  Héllo\tWORLD \n again 🚀 ",)], "t string")
    assert df.select(normalise_text("t")).first()[0] == "héllo world again 🚀"
