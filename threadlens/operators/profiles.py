"""Author profiles: latest state, change history and first sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.dates import iso_instant
from threadlens.operators.archive import latest_copy, latest_profiles


def silver_author_latest(users: DataFrame) -> DataFrame:
    """Latest known profile per id of the silver author table.

    Among the id's rows with the greatest process_date, each field is the
    largest non-NULL value; ``last_seen`` is that date and ``n_rows`` counts
    all rows of the id.
    """
    fields = ["username", "name", "created_at"]
    agg = users.groupBy("id").agg(
        *[F.max(F.struct("process_date", f)).getField(f).alias(f) for f in fields],
        F.max("process_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select("id", *fields, "last_seen", "n_rows")


def author_name_changes(users: DataFrame) -> DataFrame:
    """Accounts seen with two or more (username, name) versions (NULL equals NULL)."""
    versions = users.groupBy("id", "username", "name").agg(
        F.min("process_date").alias("_first"), F.max("process_date").alias("_last")
    )
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen")
    )
    return per_id.where(F.col("n_versions") >= 2)


def daily_new_authors(users: DataFrame) -> DataFrame:
    """Per run date: distinct authors, and those seen for the first time."""
    seen = users.select("process_date", "id").distinct()
    first = seen.groupBy("id").agg(F.min("process_date").alias("process_date"))
    n_new = first.groupBy("process_date").agg(F.count(F.lit(1)).alias("n_new"))
    n_all = seen.groupBy("process_date").agg(F.count(F.lit(1)).alias("n_authors"))
    return n_all.join(n_new, "process_date", "left").select(
        "process_date", "n_authors", F.coalesce("n_new", F.lit(0)).alias("n_new")
    )


def current_profiles(observations: DataFrame) -> DataFrame:
    """One current profile per account from observations (newest observation wins)."""
    latest = latest_profiles(observations)
    return latest.select("id", "username", "name", "created_at", F.col("observed_at").alias("last_observed"))


def upsert_profiles(current: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Merge new observations into a current-profile table.

    ``current`` has the columns of :func:`current_profiles`; an incoming
    observation replaces the stored profile when it is at least as new, even
    if its name is NULL or empty.  Merging the same observations again
    changes nothing.
    """
    incoming = current_profiles(observations)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    latest = F.max_by(F.struct("username", "name", "created_at", "last_observed"), F.col("last_observed"))
    return both.groupBy("id").agg(latest.alias("_p")).select("id", "_p.*")


def profile_history(observations: DataFrame) -> DataFrame:
    """Slowly changing history: one row per period with unchanged handle and name.

    Consecutive observations with equal (username, name), NULL equal to
    NULL, form one period; ``valid_to`` is the next period's start.  A window
    per account orders only that account's observations.
    """
    obs = observations.select("id", "username", "name", "observed_at").distinct()
    w = Window.partitionBy("id").orderBy("observed_at")
    prev_user = F.lag("username").over(w)
    prev_name = F.lag("name").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(F.col("username").eqNullSafe(prev_user) & F.col("name").eqNullSafe(prev_name))
    starts = obs.withColumn("_start", changed).where("_start")
    return starts.select(
        "id",
        "username",
        "name",
        F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def with_profiles(archive: DataFrame, observations: DataFrame) -> DataFrame:
    """Each archived post's latest copy with the handle and name that its author had at that time.

    An observation holds until the next one, the first also for the time before it, and the last
    one for posts without a readable time.  These periods don't overlap, so the join
    finds at most one for each post.  Posts of unknown authors stay, without a profile.
    """
    posts = latest_copy(archive.select("id", "author_id", "conversation_id", "created_at", "text", "archived_at"))
    known = observations.select(F.col("id").alias("_author"), "username", "name", "observed_at").dropDuplicates(["_author", "observed_at"])
    by_time = Window.partitionBy("_author").orderBy("observed_at")
    periods = known.select(
        "*", F.when(F.lag("observed_at").over(by_time).isNotNull(), F.col("observed_at")).alias("_since"), F.lead("observed_at").over(by_time).alias("_until")
    )
    written = F.coalesce(iso_instant("created_at"), F.lit("9999-12-31").cast("timestamp_ntz"))
    holds = (F.col("_since").isNull() | (written >= F.col("_since"))) & (F.col("_until").isNull() | (written < F.col("_until")))
    joined = posts.join(periods, (posts["author_id"] == F.col("_author")) & holds, "left")
    return joined.select("id", "author_id", "conversation_id", "created_at", "text", "username", "name", "observed_at")
