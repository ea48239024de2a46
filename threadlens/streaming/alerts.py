"""Replies to the brand that nobody answered, reported as soon as they are due.

The state is keyed by conversation: replies that still wait, each with a timer at its due time, and
the time of the brand's latest post.  The clock is the arrival time of archived posts.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from threadlens.functions.dates import iso_instant
from threadlens.session import SESSION_SETTINGS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHARES_OF_STATE = "spark.sql.shuffle.partitions"
PATIENCE_HOURS = 24
# One conversation is dealt over so many keys, so that a viral one is no task of its own; the brand's posts go to all of them.
SHARES = 8
ALERTS = "id long, conversation_id long, author_id long, reply_at timestamp_ntz, due_at timestamp_ntz"
EPOCH = dt.datetime(1970, 1, 1)


def _millis(t: dt.datetime) -> int:
    """Milliseconds since 1970, rounded up."""
    return -((EPOCH - t) // dt.timedelta(milliseconds=1))


class Waiting(StatefulProcessor):
    """Waiting replies of one conversation; ids that were reported are remembered, so none is reported again."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.replies = handle.getMapState("replies", "id long", "author_id long, reply_at timestamp_ntz, due_at timestamp_ntz")
        self.reported = handle.getMapState("reported", "id long", "due_at timestamp_ntz")
        self.answered = handle.getValueState("answered", "until timestamp_ntz")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # In order of arrival; an answer that arrives together with a reply comes first.
        for row in sorted((r for r in rows if r.t is not None), key=lambda r: (r.archived_at, not r.is_answer, r.id)):
            until = self.answered.get()[0] if self.answered.exists() else None
            if row.is_answer:
                if until is None or row.t > until:
                    self.answered.update((row.t,))
                for (reply,), (_, reply_at, due_at) in list(self.replies.iterator()):
                    if reply_at <= row.t and row.archived_at <= due_at:
                        self.replies.removeKey((reply,))
            elif (until is None or until < row.t) and not self.reported.containsKey((row.id,)):
                due_at = max(row.t + dt.timedelta(hours=PATIENCE_HOURS), row.archived_at)
                self.replies.updateValue((row.id,), (row.author_id, row.t, due_at))
                self.handle.registerTimer(_millis(due_at))
        return iter([])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        for (reply,), (author, reply_at, due_at) in list(self.replies.iterator()):
            if _millis(due_at) <= now:
                self.replies.removeKey((reply,))
                self.reported.updateValue((reply,), (due_at,))
                yield Row(id=reply, conversation_id=key[0], author_id=author, reply_at=reply_at, due_at=due_at)

    def close(self) -> None:
        pass


def start_unanswered_alerts(
    spark: SparkSession, first_arrivals: str, clock: str, schema: T.StructType, brand: int, out_path: str, checkpoint: str, partitions: int | None = None
) -> StreamingQuery:
    """Append a row to ``out_path`` for every reply to ``brand`` that is still unanswered when it is due.

    ``first_arrivals`` and ``clock`` are what ``start_archive_dedup`` writes: each post once, and how far the archive has come.
    A reply is due 24 hours after it was written, or on arrival if that is later.  An
    answer is a later post of the brand in the same conversation that arrives in time.
    ``partitions`` is the number of parts that the state is kept in from the first start on (None: the session's
    shuffle partitions); each costs a Python worker in every batch.
    """
    posts = spark.readStream.schema(schema).parquet(first_arrivals)
    author = F.col("author_id")
    is_answer = author == F.lit(brand)
    is_reply = (F.col("in_reply_to_user_id") == F.lit(brand)) & ~is_answer
    relevant = posts.where(F.col("conversation_id").isNotNull() & (is_answer | is_reply)).select(
        "id", "conversation_id", "author_id", iso_instant("created_at").alias("t"), "archived_at", is_answer.alias("is_answer")
    )
    own = F.array(F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int"))
    dealt = relevant.withColumn("share", F.explode(F.when(F.col("is_answer"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(own)))
    ticks = spark.readStream.schema("archived_at timestamp_ntz").parquet(clock)
    timed = dealt.unionByName(ticks, allowMissingColumns=True)
    # The same rounding as for due times, whatever the session's time zone.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("archived_at"))
    timed = timed.withColumn("_clock", F.timestamp_millis(F.ceil(micros / 1000)))
    waiting = timed.withWatermark("_clock", "0 seconds").groupBy("conversation_id", "share")
    alerts = waiting.transformWithState(Waiting(), ALERTS, "append", "eventTime")
    writer = alerts.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    # Timers need the RocksDB state store.  A query keeps the settings it started with, so others are not affected.
    wanted = {STATE_STORE: SESSION_SETTINGS[STATE_STORE]} | ({SHARES_OF_STATE: str(partitions)} if partitions else {})
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
