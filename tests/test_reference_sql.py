"""Every query with reference SQL returns exactly the SQL's rows and columns.

Runs on the dirty copy of the tables (nulls, repeated rows and keys) and on
the sf0.01 tables.
"""

import os

import pytest

from compare import duckdb_rows, spark_rows
from conftest import data_dir
from threadlens import sql
from threadlens.plans import jobs

# Query name -> job, where the job's function name differs from the query's.
RENAMED = {"created_date": "created_date_of"}


def job_for(name):
    return getattr(jobs, RENAMED.get(name, name))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, name, tables):
    folder = os.path.join(data_dir(), tables)
    got_cols, got = spark_rows(job_for(name)(spark, folder))
    exp_cols, exp = duckdb_rows(folder, sql.load(name))
    assert got_cols == exp_cols
    assert len(got) == len(exp)
    assert got == exp


ZONE_SENSITIVE = [
    "daily_engagement",
    "hourly_mentions",
    "brand_response_times",
    "conversation_summary",
    "archive_lateness",
    "extraction_windows",
    "time_range_filter",
    "run_labels",
    "mention_stream_counts",
]
