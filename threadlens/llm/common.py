"""Shared helpers: word splitting in Spark and in tasks, samples, size-checked broadcasts."""

from __future__ import annotations

import string
import sys

import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but digits and letters separates words; bytes from 0x80 on belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Lower-cases A-Z and turns every separator byte into a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b) in string.digits + string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
    for b in range(256)
)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Lower-cased words of a text as an array; NULL has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def text_words(text: str | None) -> list[bytes]:
    """The same words as UTF-8 bytes, for code that runs in tasks."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def hash64(items: list[bytes]) -> list[int]:
    """64-bit hashes that are the same in every process."""
    return list(map(xxhash.xxh3_64_intdigest, items))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; else the planner shuffles both sides.

    ``df`` should be cheap to count, such as a checkpoint.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Every document draws one of so many numbers; samples take the smallest ones.
DRAWS = 1 << 40


def draw(doc_id: str = "doc_id") -> Column:
    """A number from 0 to ``DRAWS`` - 1 that depends on the id alone."""
    return F.pmod(F.xxhash64(doc_id), F.lit(DRAWS))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of all labelled documents outside the held-out fifth; one with several labels counts as 1 if any of them is 1."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null")
    return known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents outside the held-out fifth.

    The documents with the smallest hashes of their ids are taken, so runs
    agree.  A document with several labels counts as 1 if any of them is 1.
    Only the bounded list of ids is broadcast; texts are not shuffled.
    """
    known = known_labels(labels, label)
    # Twice as many as needed are ranked, not all labels.
    upto = int(min(1.0, 2 * size / max(known.count(), 1)) * DRAWS)
    chosen = known.where(draw() < upto).orderBy(draw(), "doc_id").limit(size)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
