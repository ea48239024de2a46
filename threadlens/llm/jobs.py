"""The corpus operators applied to a folder of Parquet tables, each ``job(spark, tables) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import chat, clustering, credentials, decontamination, host_rules, language, licenses, near_duplicates, near_vectors, packing, quality_ranking, toxicity, whitening
from threadlens.llm.common import held_out
from threadlens.llm.vectors import commonest_length, on_grid
from threadlens.session import cut_lineage, read_table


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, and the items found."""
    found = decontamination.find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans."""
    found = credentials.find_credentials(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in credentials.STRONG],
        F.sha2(credentials.span_list(F.filter("spans", lambda s: s["strong"])), 256).alias("base_sha256"),
        credentials.span_list(F.col("spans")).alias("spans"),
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, summarised from the formatted text alone."""
    made = chat.format_conversations(conversations)
    made = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss_text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    documents = read_table(spark, tables, "documents")
    found = language.identify(documents, language.train(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; 0.5 and more counts as toxic."""
    documents = read_table(spark, tables, "documents")
    found = toxicity.score(documents, toxicity.train(documents, read_table(spark, tables, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; 0.3 and more counts as good."""
    documents = read_table(spark, tables, "documents")
    found = quality_ranking.score(documents, quality_ranking.train(documents, read_table(spark, tables, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality_ranking.THRESHOLD).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece went, and a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document, and whether the rules for documents and hosts keep it."""
    judged = host_rules.judge(read_table(spark, tables, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *[f"rules.{m}" for m in host_rules.MEASURES], F.col("rules.failed_hard").alias("base_failed"), "rules.kept")


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses named or granted in every document."""
    return licenses.scan(read_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 per cent alike."""
    return near_duplicates.find_groups(read_table(spark, tables, "documents"), shingle=4, percent=80)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings in 16 clusters, on a grid of 64ths: each one's cluster and distance, and what the cluster is like."""
    assigned, places = clustering.cluster(on_grid(read_table(spark, tables, "embeddings"), "embedding", length=64, scale=64), k=16, rounds=3, seed=1)
    assigned = cut_lineage(assigned)
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places.tolist()]
    clusters = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings on a grid of 256ths, whitened along the four components that explain most; one row per embedding and component.

    The components are fitted to each distinct vector once.
    """
    embeddings = read_table(spark, tables, "embeddings")
    vectors = on_grid(embeddings, "embedding", commonest_length(embeddings, "embedding"), scale=256)
    distinct = cut_lineage(vectors.select("x").distinct())
    fitted = whitening.fit(distinct)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(distinct, fitted, components=4)
    shares = F.array(*[F.lit(float(v / fitted.total_variance) if fitted.total_variance else 0.0) for v in fitted.variances[:4]])
    rows = whitening.apply(vectors, fitted, components=4).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("i")].alias("explained"), F.lit(error).alias("identity_error"))


def near_embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    return near_vectors.link_groups(read_table(spark, tables, "embeddings"), least=0.98)
