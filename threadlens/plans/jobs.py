"""Query jobs over a folder of tables, each ``job(spark, tables) -> DataFrame``.

``tables`` is a folder holding one Parquet table per name
(``<tables>/silver_tweet.parquet`` and so on): the landed page lines
(``page_lines``), the silver post and author tables (``silver_tweet``,
``silver_user``), the typed archives (``post_archive``,
``author_archive``) and the tracked accounts (``tracked_accounts``).

Jobs that write (landing, silver, gold, exports, streams) write under a
fresh folder inside the session's shared checkpoint folder and return what
they read back.  The brand, keyword and run dates are keyword arguments;
the defaults describe the monitored brand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.dates import created_date, weekday, window_end, window_start
from threadlens.functions.pages import parse_page
from threadlens.operators import archive as arc
from threadlens.operators import activity, audience, chains, communities, engagement, flatten, forecast, graph, phrases, profiles, quality, sketches, texts, threads
from threadlens.plans import erasure, extract, gold, open_silver, repair, silver, state
from threadlens.schemas import SILVER_POST
from threadlens.session import new_run_dir, read_table, side_by_side
from threadlens.sources import bronze, lake
from threadlens.sources.paged import land_searches
from threadlens.streaming import alerts
from threadlens.streaming import archive as archive_stream
from threadlens.streaming import incremental, searches
from threadlens.streaming import silver as silver_stream

# The monitored brand: its account id (as written in silver) and its search keyword.
BRAND = "1287744903"
KEYWORD = "novaloom"


def _d(s: str | dt.date) -> dt.date:
    return s if isinstance(s, dt.date) else dt.date.fromisoformat(s)


def _posts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "silver_tweet")


def _users(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "silver_user")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_lines")


def _archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "post_archive")


def _authors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "author_archive")


def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labelled_posts")


# ---------------------------------------------------------------- gold family


def daily_engagement(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Flagship: gold from all silver posts, replacing the gold table; returned as written."""
    gold_path = new_run_dir(spark, "gold")
    gold.build_gold(_posts(spark, tables), brand, gold_path)
    return gold.read_gold(spark, gold_path)


def daily_distinct_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct posts per creation day, however many extracts carried them."""
    return engagement.daily_distinct_posts(_posts(spark, tables))


def daily_distinct_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active conversations per creation day; a thread counts on each day it has posts."""
    return engagement.daily_distinct_conversations(_posts(spark, tables))


def daily_flag_sums(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per creation day, the brand-conversation and reply-to-brand sums over the engagement join."""
    return engagement.daily_flag_sums(_posts(spark, tables), brand)


def daily_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per creation day, every copy included: how much the extract overlap inflates volume."""
    return engagement.daily_row_count(_posts(spark, tables))


def brand_posts(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """The brand's own rows as (author, conversation), every copy kept: the right side of the engagement join."""
    return engagement.brand_posts(_posts(spark, tables), brand)


def conversation_flag(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per silver row: the brand's rows sharing its conversation, and whether it found any."""
    return engagement.conversation_flag(_posts(spark, tables), brand)


def reply_flag(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per silver row: whether it replies directly to the brand."""
    return engagement.reply_flag(_posts(spark, tables), brand)


def brand_conversation_join(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per conversation: the sizes of the engagement self-join, the fan-out behind the sums."""
    return engagement.brand_conversation_join(_posts(spark, tables), brand)


def multi_account_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Daily engagement of every tracked account at once, for account lists of any length."""
    tracked = read_table(spark, tables, "tracked_accounts").select(F.col("account_id").cast("string").alias("account"))
    return engagement.engagement_by_account_table(_posts(spark, tables), tracked)


def daily_engagement_dedup(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Daily engagement counting posts: each post's latest copy once, brand conversations once per post."""
    return engagement.daily_engagement_dedup(_posts(spark, tables), brand)


def daily_engagement_calendar(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Gold on a gap-free calendar, days without posts as zeros, for charts and reports."""
    return engagement.engagement_calendar(engagement.daily_engagement(_posts(spark, tables), brand))


def rolling_7day_engagement(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Seven-day trailing totals of the gold figures, smoothing the weekly cycle."""
    return engagement.rolling_7day(engagement.daily_engagement(_posts(spark, tables), brand))


def weekday_profile(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Average daily volume and replies to the brand per weekday."""
    return engagement.weekday_profile(engagement.daily_engagement(_posts(spark, tables), brand))


def created_date_of(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct post time text with its calendar day."""
    return _posts(spark, tables).select("created_at").distinct().select("created_at", created_date("created_at").alias("created_date"))


def weekday_label(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid creation day with its English short weekday name."""
    days = _posts(spark, tables).select(created_date("created_at").alias("created_date")).where(F.col("created_date").isNotNull()).distinct()
    return days.select("created_date", weekday("created_date").alias("weekday"))


def gold_incremental_refresh(spark: SparkSession, tables: str, brand: str = BRAND, cutoff: str = "2024-06-10") -> DataFrame:
    """Gold from the silver rows before ``cutoff``, then refreshed with the rest in place."""
    posts = _posts(spark, tables)
    before = posts.where(F.col("process_date") < F.lit(_d(cutoff)))
    after = posts.where(F.col("process_date") >= F.lit(_d(cutoff)))
    root = new_run_dir(spark, "gold-by-day")
    gold.write_gold_by_day(engagement.daily_engagement(before, brand), root)
    gold.refresh_gold(spark, posts, after, brand, root)
    return gold.read_gold_by_day(spark, root)


# ---------------------------------------------------------------- silver analytics


def top_conversations_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The five busiest conversations of each creation day by distinct posts."""
    return threads.top_conversations_daily(_posts(spark, tables))


def top_repliers_to_brand(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """The twenty accounts with most distinct replies to the brand over the whole period."""
    return threads.top_repliers(_posts(spark, tables), brand)


def top_repliers_named(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Top repliers labelled with their latest handle and name from the silver author table."""
    top = threads.top_repliers(_posts(spark, tables), brand)
    # top has at most 20 rows: a proven bound for the broadcast.
    ids = F.broadcast(top.select(F.col("author_id").alias("id")))
    users = _users(spark, tables).join(ids, "id", "left_semi")
    latest = profiles.silver_author_latest(users).select(F.col("id").alias("author_id"), "username", "name")
    return top.join(latest, "author_id", "left").select("rank", "author_id", "username", "name", "n_replies")


def brand_response_times(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """For each reply to the brand, the brand's next post in that conversation and the wait."""
    return threads.brand_response_times(_posts(spark, tables), brand)


def brand_reply_coverage(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per day: replies to the brand, how many it answered within 24 hours, median wait."""
    return threads.brand_reply_coverage(_posts(spark, tables), brand)


def brand_activity_daily(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per creation day: the brand's own posts, replies, conversations and accounts replied to."""
    return threads.brand_activity_daily(_posts(spark, tables), brand)


def conversation_summary(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """One profile row per conversation: size, participants, time span, brand part."""
    return threads.conversation_summary(_posts(spark, tables), brand)


def author_activity_daily(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per author and creation day: distinct posts, conversations and replies to the brand."""
    return threads.author_activity_daily(_posts(spark, tables), brand)


def daily_unique_authors(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Per creation day: distinct authors other than the brand, and those replying to it."""
    return threads.daily_unique_authors(_posts(spark, tables), brand)


def mention_form_counts(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Distinct posts writing the keyword as a handle, a hashtag or plain text."""
    return threads.mention_form_counts(_posts(spark, tables), keyword)


def hourly_mentions(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Per UTC hour: distinct posts and authors mentioning the keyword."""
    return threads.hourly_mentions(_posts(spark, tables), keyword)


def late_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts first captured more than a day after their creation day."""
    return threads.late_posts(_posts(spark, tables))


def metric_growth(spark: SparkSession, tables: str) -> DataFrame:
    """How each post's likes and retweets grew between its first and last capture."""
    return threads.metric_growth(_posts(spark, tables))


def extract_overlap_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date: rows, ids, ids shared with the previous run, plain duplicate rows."""
    return threads.extract_overlap_audit(_posts(spark, tables))


def silver_row_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows that break a rule, from the quarantine table; the others go to a table of their own, unchanged."""
    passing, failing = quality.split_valid(_posts(spark, tables))
    passing.write.parquet(new_run_dir(spark, "silver-valid"))
    out = new_run_dir(spark, "silver-quarantine")
    failing.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "process_date", "reason")


def reply_graph_components(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Communities of accounts linked by replies to each other, the brand hub left out."""
    return graph.reply_graph_components(_posts(spark, tables), brand)


def author_reply_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Influence of accounts in the reply network (weighted PageRank)."""
    return graph.author_reply_rank(_posts(spark, tables))


def mention_volume_forecast(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """The next week's daily count of posts mentioning the keyword, with a band."""
    return forecast.mention_volume_forecast(_posts(spark, tables), keyword)


def text_topic_clusters(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Posts mentioning the keyword grouped into topics, with each topic's share."""
    return texts.text_topic_clusters(_posts(spark, tables), _labelled(spark, tables), keyword)


def daily_sentiment(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Per day: posts mentioning the keyword and their shares of negative, neutral and positive ones."""
    return texts.daily_sentiment(_posts(spark, tables), _labelled(spark, tables), keyword)


def mention_spikes(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Hours with far more mentions than the week before, and the conversation behind each."""
    return audience.mention_spikes(_posts(spark, tables), keyword)


def author_retention(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Weekly cohorts of accounts replying to the brand, and how many come back in later weeks."""
    return audience.author_retention(_posts(spark, tables), brand)


def rolling_active_authors(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Distinct authors, and authors replying to the brand, over the 7 and 28 days up to each day."""
    return activity.rolling_active_authors(_posts(spark, tables), brand)


def conversation_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Bursts of activity in each conversation, with quiet times of more than six hours between them."""
    return activity.conversation_sessions(_posts(spark, tables))


def audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """People who reply to both of two tracked accounts, for every pair."""
    return activity.audience_overlap(_posts(spark, tables), read_table(spark, tables, "tracked_accounts"))


def volume_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which the daily number of posts kept its level, and where it shifted."""
    return activity.volume_change_points(_posts(spark, tables))


def trending_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The ten phrases of each day that are used far more than in the week before."""
    return phrases.trending_phrases(_posts(spark, tables))


def tracked_phrase_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Archived posts and authors that mention each watched phrase; the watch list comes from the labelled posts."""
    return phrases.phrase_mentions(_archive(spark, tables), phrases.watch_list(_labelled(spark, tables)))


def reply_communities(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Circles of accounts that mostly reply to each other, inside the groups that replies connect."""
    return communities.reply_communities(_posts(spark, tables), brand)


def reply_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """How closely the accounts around each account talk with each other."""
    return graph.reply_triangles(_posts(spark, tables))


def conversation_depth(spark: SparkSession, tables: str) -> DataFrame:
    """The longest chain of replies in each archived conversation."""
    return graph.conversation_depth(_archive(spark, tables), read_table(spark, tables, "reply_links"))


def repeated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Copy-pasted messages: normalised texts posted as five or more distinct posts."""
    return texts.repeated_texts(_posts(spark, tables))


def near_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of posts whose texts are nearly the same, beyond exact copies."""
    return texts.near_duplicate_texts(_posts(spark, tables))


def daily_conversations_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct active conversations per day, from HLL sketches."""
    return sketches.daily_conversations_approx(_posts(spark, tables))


def daily_unique_authors_approx(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Approximate distinct authors other than the brand per day, from HLL sketches."""
    return sketches.daily_unique_authors_approx(_posts(spark, tables), brand)


def heavy_authors_approx(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty accounts posting most rows, with their counts."""
    return sketches.heavy_authors(_posts(spark, tables))


def post_sample(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible one-percent sample of distinct posts, kept independently per post."""
    return sketches.sample_posts(_posts(spark, tables), fraction, seed)


def latest_post_state(spark: SparkSession, tables: str) -> DataFrame:
    """The post table: the history merged date by date, the last run date as a daily run does, and that again."""
    posts = _posts(spark, tables)
    root = new_run_dir(spark, "post-state")
    last = F.lit(posts.agg(F.max("process_date")).first()[0])
    for batch in (posts.where(F.col("process_date") < last), posts.where(F.col("process_date") == last), posts.where(F.col("process_date") == last)):
        state.merge_posts(batch, root)
    return state.current_posts(spark.read.parquet(root))


# ---------------------------------------------------------------- authors


def silver_author_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest known profile of every author in the silver author table."""
    return profiles.silver_author_latest(_users(spark, tables))


def author_name_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts seen with more than one handle or display name."""
    return profiles.author_name_changes(_users(spark, tables))


def daily_new_authors(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date: distinct authors seen, and those seen for the first time."""
    return profiles.daily_new_authors(_users(spark, tables))


def author_profile_current(spark: SparkSession, tables: str, loaded_until: str = "2024-06-01") -> DataFrame:
    """The profile table loaded with the observations before a date, then upserted with those since."""
    observed = _authors(spark, tables)
    early = F.to_date("observed_at") < F.lit(_d(loaded_until))
    root = new_run_dir(spark, "profiles")
    state.upsert_profile_table(spark, observed.where(early), None, f"{root}/v1")
    state.upsert_profile_table(spark, observed.where(~early), f"{root}/v1", f"{root}/v2")
    return spark.read.parquet(f"{root}/v2")


def author_profile_history(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which each account's handle and display name stayed the same."""
    return profiles.profile_history(_authors(spark, tables))


# ---------------------------------------------------------------- archive search


def keyword_search(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Latest archived copies of posts mentioning the keyword as a whole token."""
    return arc.keyword_search(_archive(spark, tables), keyword).select("id", "author_id", "created_at", "text")


def time_range_filter(
    spark: SparkSession, tables: str, start: str | None = "2024-05-10T00:00:00Z", end: str | None = "2024-05-12T06:30:00Z"
) -> DataFrame:
    """Latest archived copies created in a half-open range whose bounds are optional."""
    return arc.time_range_filter(arc.latest_copy(_archive(spark, tables).select("id", "created_at", "archived_at")), start, end).select("id", "created_at")


def select_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Archived posts restricted to the seven requested post fields."""
    return arc.select_fields(_archive(spark, tables))


def author_expansion(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Latest profiles of the authors of posts matching the keyword."""
    return arc.author_expansion(arc.keyword_search(_archive(spark, tables), keyword), _authors(spark, tables))


def extraction_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every archived post with the two daily runs whose 48-hour windows hold it."""
    return arc.extraction_windows(arc.latest_copy(_archive(spark, tables).select("id", "created_at", "archived_at"))).drop("_t")


def posts_with_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Every archived post with the handle and name its author had when writing it."""
    return profiles.with_profiles(_archive(spark, tables), _authors(spark, tables))


def archive_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Per creation day: archived posts, late arrivals (24 h or more) and the worst lateness."""
    return arc.archive_lateness(_archive(spark, tables))


def pack_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The archive packed into pages per run date and hourly slice (all runs it spans)."""
    posts = arc.latest_copy(_archive(spark, tables))
    runs = arc.assign_runs(posts)
    numbered = arc.number_pages(runs, per_slice=True)
    pages = arc.pack_pages(numbered, _authors(spark, tables), ["extract_date", "slice", "page_no"])
    return pages.select(
        "extract_date",
        F.col("slice").cast("int").alias("slice"),
        F.col("page_no").cast("int").alias("page_no"),
        "n_posts",
        F.col("newest_id").cast("long").alias("newest_id"),
        F.col("oldest_id").cast("long").alias("oldest_id"),
        F.coalesce(F.size("users"), F.lit(0)).cast("int").alias("n_users"),
    )


def extract_to_bronze(spark: SparkSession, tables: str, keyword: str = KEYWORD, run_date: str = "2024-05-21") -> DataFrame:
    """One run of the search: pages landed under its date, returned as landed."""
    d = _d(run_date)
    pages = extract.extract_pages(_archive(spark, tables), _authors(spark, tables), keyword, [d])
    root = new_run_dir(spark, "bronze")
    bronze.land_lines(extract.as_landed_lines(pages), root)
    landed = bronze.read_landed(spark, root)
    n_posts = F.size(F.coalesce(parse_page("line").getField("data"), F.array())).cast("int")
    return landed.select("extract_date", F.col("line_no").alias("page_no"), n_posts.alias("n_posts"), "line")


def _extract_and_transform(spark: SparkSession, tables: str, keyword: str, dates: list[dt.date]) -> DataFrame:
    pages = extract.extract_pages(_archive(spark, tables), _authors(spark, tables), keyword, dates)
    bronze_root = new_run_dir(spark, "bronze")
    bronze.land_lines(extract.as_landed_lines(pages), bronze_root)
    silver_root = new_run_dir(spark, "silver")
    landed = bronze.read_landed(spark, bronze_root)
    silver.transform(landed, dates, silver_root, f"{silver_root}/quarantine")
    return lake.read_table(spark, f"{silver_root}/tweet", SILVER_POST)


def backfill(spark: SparkSession, tables: str, keyword: str = KEYWORD, first: str = "2024-05-26", last: str = "2024-05-30") -> DataFrame:
    """Extract and transform every run date in [first, last] in one pass."""
    d0, d1 = _d(first), _d(last)
    dates = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]
    return _extract_and_transform(spark, tables, keyword, dates)


def scheduled_daily_run(spark: SparkSession, tables: str, keyword: str = KEYWORD, run_date: str = "2024-06-03") -> DataFrame:
    """The daily run for one logical date: search, land, then flatten into silver."""
    return _extract_and_transform(spark, tables, keyword, [_d(run_date)])


def repair_damaged_runs(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Landed run dates with cut or broken files searched again; silver posts of all dates, marked where repaired."""
    lines = _lines(spark, tables)
    root = new_run_dir(spark, "repair")
    lake.replace_partitions(lines, f"{root}/pages", "extract_date")
    dates = sorted(r[0] for r in lines.select("extract_date").distinct().collect())
    silver.transform(lines, dates, f"{root}/silver", f"{root}/silver/quarantine")
    damaged = repair.repair_damaged_runs(
        spark, f"{root}/pages", f"{root}/silver", _archive(spark, tables), _authors(spark, tables), keyword, f"{root}/work"
    )
    repaired = [r[0] for r in damaged.select("extract_date").distinct().collect()]
    posts = lake.read_table(spark, f"{root}/silver/tweet", SILVER_POST)
    return posts.withColumn("repaired", F.col("process_date").isin(repaired))


# ---------------------------------------------------------------- bronze pages


def explode_posts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per post carried by each valid landed page, with its position."""
    return flatten.explode_posts(_lines(spark, tables).select("file_name", "line_no", "line")).select(
        "file_name", "line_no", F.col("pos").cast("int").alias("pos"), F.col("post.id").alias("id")
    )


def project_post_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The six named string fields of every landed post."""
    posts = flatten.explode_posts(_lines(spark, tables).select("file_name", "line_no", "line"))
    return flatten.project_post_fields(posts).withColumn("pos", F.col("pos").cast("int"))


def flatten_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The public metrics of every landed post as columns."""
    posts = flatten.explode_posts(_lines(spark, tables).select("file_name", "line_no", "line"))
    return flatten.flatten_metrics(posts).withColumn("pos", F.col("pos").cast("int"))


def flatten_users(spark: SparkSession, tables: str) -> DataFrame:
    """One row per author profile included in each valid landed page, duplicates kept."""
    users = flatten.flatten_users(_lines(spark, tables).select("extract_date", "file_name", "line_no", "line"))
    return users.withColumn("pos", F.col("pos").cast("int"))


def json_scan_nested(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed line: whether it is a valid page, and its sizes, cursor and result count."""
    return flatten.scan_pages(_lines(spark, tables).select("file_name", "line_no", "line"))


def corrupt_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid landed lines, written to a quarantine table apart from silver and read back."""
    bad = flatten.corrupt_lines(_lines(spark, tables).select("extract_date", "file_name", "line_no", "line"))
    out = new_run_dir(spark, "quarantine")
    # One plain table: without a bad line it is empty, but it is there.
    bad.write.parquet(out)
    return spark.read.parquet(out).select("extract_date", "file_name", "line_no", "n_chars")


def extract_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed run date: files, bad lines, empty pages, posts and missing fields; warns on bad lines."""
    report = quality.extract_quality_report(_lines(spark, tables))
    quality.alert_on_corrupt(report)
    return report


def cursor_chain_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: whether its cursor chain is complete, broken, ambiguous or cut short."""
    return chains.cursor_chain_audit(_lines(spark, tables))


def _replayed(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded searches replayed chain by chain; written once, failed chains included."""
    out = new_run_dir(spark, "replayed")
    chains.replay_chains(_lines(spark, tables)).write.parquet(out)
    return spark.read.parquet(out)


def paged_source(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded pages in the order of their cursor chains; failed chains go to a report of their own."""
    pages = _replayed(spark, tables)
    pages.where(F.col("status") != "ok").select("file_name", "status").write.parquet(new_run_dir(spark, "failed-chains"))
    return pages.where(F.col("status") == "ok").select("file_name", "extract_date", "page_seq", "line_no", "n_posts")


def paged_search_to_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Whole recorded searches landed as bronze and read back; failed slices go to a report of their own."""
    text = _lines(spark, tables).select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    fetched = _replayed(spark, tables).join(text, ["file_name", "line_no"], "left")
    root = new_run_dir(spark, "bronze")
    land_searches(fetched, root).write.parquet(new_run_dir(spark, "failed-searches"))
    return bronze.read_landed(spark, root)


def page_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Valid landed pages re-serialised under the page schema, one JSON line each."""
    return flatten.reserialise_pages(_lines(spark, tables).select("file_name", "line_no", "line"))


def run_labels(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Window bounds as request text and the date labels of each landed run date."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss'.00Z'"
    d = _lines(spark, tables).select("extract_date").distinct()
    ds = F.date_format("extract_date", "yyyy-MM-dd")
    nodash = F.date_format("extract_date", "yyyyMMdd")
    return d.select(
        "extract_date",
        F.date_format(window_start("extract_date"), fmt).alias("start_time"),
        F.date_format(window_end("extract_date"), fmt).alias("end_time"),
        ds.alias("ds"),
        nodash.alias("ds_nodash"),
        F.concat(F.lit("extract_date="), ds).alias("partition"),
        extract.run_file_name(keyword, F.col("extract_date")).alias("file_name"),
    )


def bronze_land(spark: SparkSession, tables: str, rerun_date: str = "2024-05-20") -> DataFrame:
    """Land every page line under its run date, land one date again, read the root back."""
    lines = _lines(spark, tables)
    root = new_run_dir(spark, "bronze")
    bronze.land_lines(lines, root)
    bronze.land_lines(lines.where(F.col("extract_date") == F.lit(_d(rerun_date))), root)
    return bronze.read_landed(spark, root)


def bronze_to_silver(spark: SparkSession, tables: str, run_date: str = "2024-05-20") -> DataFrame:
    """Flatten one extract date into silver posts and authors (plus quarantine)."""
    d = _d(run_date)
    root = new_run_dir(spark, "silver")
    silver.transform(_lines(spark, tables), [d], root, f"{root}/quarantine")
    posts = lake.read_table(spark, f"{root}/tweet", SILVER_POST)
    return posts.where(F.col("process_date") == F.lit(d))


def silver_all_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed date to silver with all metrics and profile fields found; the metrics read back, one per row."""
    root = new_run_dir(spark, "silver-open")
    open_silver.transform(_lines(spark, tables), root)
    return open_silver.read_metrics(spark, root).select("process_date", "id", "metric", "value")


def account_erasure(spark: SparkSession, tables: str, account: str = "50007919", brand: str = BRAND) -> DataFrame:
    """One account erased from bronze and silver, gold recomputed; rows removed and left per run date."""
    root = new_run_dir(spark, "erasure")
    side_by_side(
        lambda: bronze.land_lines(_lines(spark, tables), f"{root}/bronze"),
        lambda: lake.replace_partitions(_posts(spark, tables), f"{root}/silver/tweet", "process_date"),
        lambda: lake.replace_partitions(_users(spark, tables), f"{root}/silver/user", "process_date"),
    )
    return erasure.erase_account(spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold", account, brand, f"{root}/work")


def bronze_to_gold(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Every landed date to silver, then gold from all of silver."""
    lines = _lines(spark, tables)
    dates = sorted(r[0] for r in lines.select("extract_date").distinct().collect())
    root = new_run_dir(spark, "silver")
    silver.transform(lines, dates, root, f"{root}/quarantine")
    posts = lake.read_table(spark, f"{root}/tweet", SILVER_POST)
    gold_path = new_run_dir(spark, "gold")
    gold.build_gold(posts, brand, gold_path)
    return gold.read_gold(spark, gold_path)


def incremental_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Land the pages, stream them into silver from a checkpoint, read silver back."""
    bronze_root = new_run_dir(spark, "bronze")
    bronze.land_lines(_lines(spark, tables), bronze_root)
    silver_root = new_run_dir(spark, "silver")
    q = incremental.start_incremental_silver(
        spark, bronze_root, silver_root, f"{silver_root}/quarantine", f"{silver_root}/_checkpoint"
    )
    q.awaitTermination()
    return lake.read_table(spark, f"{silver_root}/tweet", SILVER_POST)


# ---------------------------------------------------------------- lake layout and exports


def _silver_by_run(spark: SparkSession, tables: str) -> str:
    root = new_run_dir(spark, "silver-tweet")
    lake.replace_partitions(_posts(spark, tables), root, "process_date")
    return root


def partitioned_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Silver written partitioned by run date and read back as one table."""
    return lake.read_table(spark, _silver_by_run(spark, tables), SILVER_POST)


def partition_overwrite(spark: SparkSession, tables: str, filtered: str = "2024-05-20", emptied: str = "2024-05-21") -> DataFrame:
    """Replace one date with its liked rows and another with nothing, then count per date."""
    root = _silver_by_run(spark, tables)
    posts = _posts(spark, tables)
    liked = posts.where((F.col("process_date") == F.lit(_d(filtered))) & (F.col("like_count") > 0))
    nothing = posts.where(F.lit(False))
    lake.replace_partitions(liked.unionByName(nothing), root, "process_date", [_d(filtered), _d(emptied)])
    back = lake.read_table(spark, root, SILVER_POST)
    return back.groupBy("process_date").agg(F.count(F.lit(1)).alias("n_rows"))


def snapshot_overwrite(spark: SparkSession, tables: str, first_brand: str = "50023757", brand: str = BRAND) -> DataFrame:
    """Gold written for one brand, then replaced by another brand's gold, read back."""
    posts = _posts(spark, tables)
    path = new_run_dir(spark, "gold")
    gold.build_gold(posts, first_brand, path)
    gold.build_gold(posts, brand, path)
    return gold.read_gold(spark, path)


def gold_readback(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Gold written as JSON Lines and read back under its declared types."""
    path = new_run_dir(spark, "gold")
    lake.replace_table(engagement.daily_engagement(_posts(spark, tables), brand), path, fmt="json")
    return gold.read_gold(spark, path)


def single_file_export(spark: SparkSession, tables: str, brand: str = BRAND) -> DataFrame:
    """Gold written as exactly one data file and read back."""
    path = new_run_dir(spark, "gold")
    gold.build_gold(_posts(spark, tables), brand, path, single_file=True)
    return gold.read_gold(spark, path)


def sized_export(spark: SparkSession, tables: str, n_files: int = 5) -> DataFrame:
    """Silver rebalanced into five files of similar size; files and rows read back."""
    path = new_run_dir(spark, "export")
    lake.export_sized(_posts(spark, tables), path, n_files)
    back = spark.read.parquet(path)
    files = lake.data_files(back)
    return files.agg(F.count(F.lit(1)).cast("int").alias("n_files"), F.sum("n_rows").cast("long").alias("n_rows"))


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Silver exported as CSV with a header and read back unchanged."""
    path = new_run_dir(spark, "csv")
    lake.export_csv(_posts(spark, tables).select(*SILVER_POST.names), path)
    return lake.read_csv_export(spark, path, SILVER_POST)


def _export_by_day(spark: SparkSession, tables: str) -> str:
    path = new_run_dir(spark, "by-day")
    posts = _posts(spark, tables).withColumn("created_date", created_date("created_at"))
    lake.export_by_day(posts, path)
    return path


def event_date_export(spark: SparkSession, tables: str) -> DataFrame:
    """Silver exported by creation day; rows per day folder read back."""
    back = spark.read.parquet(_export_by_day(spark, tables))
    return back.groupBy("created_date").agg(F.count(F.lit(1)).alias("n_rows"))


def partition_pruned_read(spark: SparkSession, tables: str, day: str = "2024-05-20") -> DataFrame:
    """Read one creation day of the by-day export; only that folder is listed and read."""
    back = spark.read.parquet(_export_by_day(spark, tables))
    return back.where(F.col("created_date") == F.lit(_d(day))).select(*SILVER_POST.names, "created_date")


def clustered_export(spark: SparkSession, tables: str) -> DataFrame:
    """Silver exported by creation day with each day's rows gathered; rows and files per day."""
    path = new_run_dir(spark, "clustered")
    posts = _posts(spark, tables).withColumn("created_date", created_date("created_at"))
    lake.export_clustered(posts, path)
    back = spark.read.parquet(path).select("created_date", F.col("_metadata.file_path").alias("f"))
    return back.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("f").cast("int").alias("n_files")
    )


# ---------------------------------------------------------------- streams


def mention_stream_counts(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Hourly keyword mentions counted by a stream over the archive, late arrivals dropped."""
    archive = _archive(spark, tables)
    root = new_run_dir(spark, "archive-stream")
    archive_stream.land_archive(archive, f"{root}/landing")
    q = archive_stream.start_mention_counts(
        spark, f"{root}/landing", archive.schema, keyword, f"{root}/mentions", f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return archive_stream.read_mention_counts(spark, f"{root}/mentions")


def archive_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The archive streamed into a feed that emits each post once, at its first arrival."""
    archive = _archive(spark, tables)
    root = new_run_dir(spark, "archive-dedup")
    archive_stream.land_archive(archive, f"{root}/landing")
    q = archive_stream.start_archive_dedup(spark, f"{root}/landing", archive.schema, f"{root}/posts", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/posts").select(*archive_stream.DEDUP_COLUMNS)


def unanswered_replies(spark: SparkSession, tables: str, brand: str = BRAND, landings: int = 3, partitions: int = 16) -> DataFrame:
    """Replies to the brand left unanswered for 24 hours, reported while the archive arrives in a few landings.

    Only replies to one account wait in the state, so few ``partitions`` hold them.
    """
    archive = _archive(spark, tables)
    columns = ["id", "author_id", "conversation_id", "in_reply_to_user_id", "created_at", "archived_at"]
    root = new_run_dir(spark, "unanswered")
    shares = [i / landings for i in range(1, landings + 1)]
    until = archive.agg(F.percentile_approx("archived_at", shares)).first()[0] or []
    for after, upto in zip([None, *until], until):
        since = F.lit(True) if after is None else F.col("archived_at") > F.lit(after)
        archive_stream.land_archive(archive.where(since & (F.col("archived_at") <= F.lit(upto))), f"{root}/landing")
        archive_stream.start_archive_dedup(
            spark, f"{root}/landing", archive.schema, f"{root}/posts", f"{root}/_posts", columns=columns, clock_root=f"{root}/clock"
        ).awaitTermination()
        alerts.start_unanswered_alerts(
            spark, f"{root}/posts", f"{root}/clock", archive.select(*columns).schema, int(brand), f"{root}/alerts", f"{root}/_alerts", partitions
        ).awaitTermination()
    return spark.read.schema(alerts.ALERTS).parquet(f"{root}/alerts") if until else spark.createDataFrame([], alerts.ALERTS)


def search_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded searches followed page by page as a stream; posts as delivered, searches that stopped early in a report."""
    lines = _lines(spark, tables)
    root = new_run_dir(spark, "searches")
    searches.ask(lines.select("file_name").distinct(), root)
    query = searches.start_search_stream(spark, searches.recorded(lines), root)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    searches.read_stopped(spark, root).write.parquet(f"{root}/stopped")
    return searches.read_posts(spark, root)


def silver_stream_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day rows and distinct posts kept up to date by streams over silver."""
    silver_root = _silver_by_run(spark, tables)
    out = new_run_dir(spark, "silver-counts")
    for q in silver_stream.start_daily_counts(spark, silver_root, out, f"{out}/_checkpoint"):
        q.awaitTermination()
    return silver_stream.read_daily_counts(spark, out)
