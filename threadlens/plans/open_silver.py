"""Bronze -> silver with every metric and profile field that the pages carry.

The usual silver tables have a fixed set of columns.  Here the columns are the
names found in the pages, so a metric that the service adds one day is kept
from that day on.  A column remembers the name as written in its metadata:
Spark does not tell columns apart by case, and a metric may be called like a
column of the post itself, so some columns get a number behind their name.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.pages import parse_page
from threadlens.schemas import METRICS, OPEN_PAGE, SILVER_POST_COLUMNS, SILVER_USER_COLUMNS
from threadlens.session import spread
from threadlens.sources.lake import quoted, read_table, replace_partitions

POST_FIELDS = [c for c in SILVER_POST_COLUMNS if c not in METRICS]
DAY = "process_date"


def _names(maps: DataFrame, usual: list[str]) -> list[str]:
    """The usual names and all other keys of the column ``m``; they become the table's columns."""
    return sorted({r[0] for r in maps.select(F.explode(F.map_keys("m"))).distinct().collect()}.union(usual))


def _columns(names: list[str], taken: list[str], value) -> list[Column]:
    """One column per name, called so unless that is taken, with the name in its metadata."""
    used = {t.lower() for t in taken}
    columns = []
    for name in names:
        column, n = name, 1
        while column.lower() in used:
            n += 1
            column = f"{name}_{n}"
        used.add(column.lower())
        columns.append(value(F.try_element_at("m", F.lit(name))).alias(column, metadata={"member": name}))
    return columns


def _whole_number(value: Column) -> Column:
    """The variant as BIGINT if it is a whole number that fits, else NULL."""
    whole = F.schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\([0-9]+,0\))$")
    return F.when(whole, F.try_variant_get(value, "$", "bigint"))


def transform(lines: DataFrame, root: str) -> None:
    """Write ``<root>/tweet`` and ``<root>/user``, replacing the run dates of ``lines``."""
    page = parse_page("line", OPEN_PAGE)
    # Parsed once for the names and both tables.
    pages = spread(lines.select("extract_date", "line")).select(F.col("extract_date").alias(DAY), page.alias("p")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = [r[0] for r in pages.select(DAY).distinct().collect()]
        posts = pages.select(DAY, F.explode("p.data").alias("_post")).select(DAY, "_post.*").withColumnRenamed("public_metrics", "m")
        metrics = _columns(_names(posts, METRICS), [*POST_FIELDS, DAY], _whole_number)
        replace_partitions(posts.select(*POST_FIELDS, *metrics, DAY), f"{root}/tweet", DAY, dates)
        users = pages.select(DAY, F.explode("p.includes.users").alias("m"))
        fields = _columns(_names(users, SILVER_USER_COLUMNS), [DAY], lambda v: v)
        replace_partitions(users.select(*fields, DAY), f"{root}/user", DAY, dates)
    finally:
        pages.unpersist()


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The post table in long form: its columns, and a row per post row and metric that is not NULL."""
    posts = read_table(spark, f"{root}/tweet", mergeSchema=True)
    members = [(f.metadata["member"], f.name) for f in posts.schema if "member" in f.metadata]
    values = [F.struct(F.lit(member).alias("metric"), F.col(quoted(column)).alias("value")) for member, column in members]
    none = F.array().cast("array<struct<metric:string,value:bigint>>")
    long = posts.select(*POST_FIELDS, DAY, F.explode(F.array(*values) if values else none).alias("_m"))
    return long.select(*POST_FIELDS, DAY, "_m.metric", "_m.value").where(F.col("value").isNotNull())

