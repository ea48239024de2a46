"""Searches followed page by page, as a stream whose input is the list of pages still to fetch.

A request names a search and the cursor of its next page.  Each batch fetches the pages that
are asked for, writes what they hold and asks for the pages that they name as next; the same
stream then picks these requests up.  The stream's checkpoint therefore says where every
search stands.  After a stop each goes on at its next cursor, and a batch that is run again
replaces its own output.  New searches can be added while others run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.pages import parse_page
from threadlens.schemas import PAGE
from threadlens.session import cut_lineage, new_run_dir

REQUEST = "file_name string, cursor string, page_seq int, asked array<string>"
DELIVERED = "delivered"
# So many requests, of about a hundred bytes each, are sent to all tasks; more are shuffled with the pages.
BROADCAST_REQUESTS = 500_000
POST = ["id", "author_id", "conversation_id", "created_at", "text"]

# Takes requests (file_name, cursor), returns (file_name, cursor, line): the pages that the service has for them.
Fetch = Callable[[DataFrame], DataFrame]


def ask(searches: DataFrame, root: str) -> None:
    """Start the searches (``file_name``): ask for the first page of each."""
    first = searches.select("file_name", F.lit(None).cast("string").alias("cursor"), F.lit(1).alias("page_seq"), F.array().cast("array<string>").alias("asked"))
    first.write.parquet(f"{root}/requests/batch=new-{uuid.uuid4().hex}")


def recorded(lines: DataFrame) -> Fetch:
    """A service that answers from recorded pages (file_name, line_no, cursor, line).

    The pages are written once, each line once.  A request then reads them
    in place: the list of what is asked for goes to the pages, not the pages to the list.
    """
    spark = lines.sparkSession
    path = new_run_dir(spark, "recorded-pages")
    lines.select("file_name", "line_no", "cursor", "line").dropDuplicates(["file_name", "line_no"]).drop("line_no").write.parquet(path)
    pages = spark.read.schema("file_name string, cursor string, line string").parquet(path)

    def fetch(requests: DataFrame) -> DataFrame:
        wanted = requests.select(F.col("file_name").alias("_file"), F.col("cursor").alias("_cursor"))
        if wanted.count() <= BROADCAST_REQUESTS:
            wanted = F.broadcast(wanted)
        return pages.join(wanted, (F.col("file_name") == F.col("_file")) & F.col("cursor").eqNullSafe(F.col("_cursor"))).select("file_name", "cursor", "line")

    return fetch


def start_search_stream(spark: SparkSession, fetch: Fetch, root: str) -> StreamingQuery:
    """Follow the searches of ``root`` until the query is stopped.

    A search ends with a page that names no next one.  It stops early if the
    service has no page or several for a cursor, if the cursor was asked for before, or if the page
    isn't one complete JSON object.
    """
    requests = spark.readStream.schema(f"{REQUEST}, batch string").parquet(f"{root}/requests").select("file_name", "cursor", "page_seq", "asked")

    def follow(batch: DataFrame, batch_id: int) -> None:
        asked = cut_lineage(batch.distinct())
        found = fetch(asked).groupBy("file_name", "cursor").agg(F.count(F.lit(1)).alias("n"), F.first("line").alias("line"))
        found = found.select(F.col("file_name").alias("_file"), F.col("cursor").alias("_cursor"), "n", "line")
        answered = asked.join(found, (F.col("file_name") == F.col("_file")) & F.col("cursor").eqNullSafe(F.col("_cursor")), "left")
        # Parsed only now: lines are smaller to shuffle than what they hold.
        answered = answered.withColumn("page", parse_page("line"))
        status = (
            F.when(F.col("n").isNull(), "broken")
            .when((F.col("n") > 1) | F.coalesce(F.array_contains("asked", F.col("cursor")), F.lit(False)), "repeated")
            .when(F.col("page").isNull(), "corrupt")
            .otherwise(DELIVERED)
        )
        pages = answered.select("file_name", "cursor", "page_seq", "asked", status.alias("status"), F.col("page.meta.next_token").alias("next"), F.col("page.data").alias("data"))
        out = f"{root}/pages/batch={batch_id}"
        pages.write.mode("overwrite").parquet(out)
        on = batch.sparkSession.read.schema(pages.schema).parquet(out).where((F.col("status") == DELIVERED) & (F.col("next") != ""))
        asked_for = F.when(F.col("cursor").isNull(), F.col("asked")).otherwise(F.array_append("asked", F.col("cursor")))
        following = on.select("file_name", F.col("next").alias("cursor"), (F.col("page_seq") + 1).alias("page_seq"), asked_for.alias("asked"))
        if not following.isEmpty():
            following.write.mode("overwrite").parquet(f"{root}/requests/batch={batch_id}")

    return requests.writeStream.foreachBatch(follow).option("checkpointLocation", f"{root}/_checkpoint").start()


def _pages(spark: SparkSession, root: str) -> DataFrame:
    data = PAGE["data"].dataType.simpleString()
    return spark.read.schema(f"file_name string, page_seq int, status string, data {data}").parquet(f"{root}/pages")


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts delivered so far, in the order of pages and positions within them."""
    posts = _pages(spark, root).where(F.col("status") == DELIVERED).select("file_name", "page_seq", F.posexplode("data").alias("i", "post"))
    return posts.select("file_name", "page_seq", (F.col("i") + 1).alias("position"), *[F.col(f"post.{c}").alias(c) for c in POST])


def read_stopped(spark: SparkSession, root: str) -> DataFrame:
    """Searches that stopped early, and why."""
    return _pages(spark, root).where(F.col("status") != DELIVERED).select("file_name", F.col("status").alias("reason"))
