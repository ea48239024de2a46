"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it wrote.  All but the last keep the
columns of ``documents``: rules and hosts reject documents, one document of each
group of near duplicates stays, documents that hold benchmark passages go, and secrets are
masked.  The last stage cuts and packs the token ids of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import credentials, decontamination, host_rules, near_duplicates, packing
from threadlens.session import new_run_dir, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules for documents and hosts reject."""
    return host_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with five-word shingles at least 80 per cent alike."""
    return near_duplicates.first_of_each_group(docs, shingle=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that passages of the benchmark contaminate."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and linked credentials in the texts."""
    return credentials.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences; one row per piece."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
