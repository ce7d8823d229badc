"""Compare jobs with their reference SQL on sample tables extended with duplicate, re-keyed, null and empty rows."""

import duckdb
import pytest

from tests.comparison import assert_same_rows, collect_rows
from touchline.llm import jobs, jobs_sql

DOCUMENTS_SPEC = ("documents", "doc_id", "text")


@pytest.mark.parametrize(
    "job, sql, table, key, content",
    [
        pytest.param(
            jobs.warc_round_trip,
            jobs_sql.WARC_ROUND_TRIP,
            "pages",
            "page_id",
            "html",
            id="archives",
        ),
        pytest.param(
            jobs.repeated_passages,
            jobs_sql.REPEATED_PASSAGES,
            *DOCUMENTS_SPEC,
            id="passages",
        ),
        pytest.param(
            jobs.benchmark_contamination,
            jobs_sql.BENCHMARK_CONTAMINATION,
            *DOCUMENTS_SPEC,
            id="contamination",
        ),
        pytest.param(
            jobs.source_divergence,
            jobs_sql.SOURCE_DIVERGENCE,
            *DOCUMENTS_SPEC,
            id="divergence",
        ),
    ],
)
def test_job_matches_reference_sql(
    spark, small_dir, tmp_path, job, sql, table, key, content
):
    connection = duckdb.connect()
    connection.sql(f"""
        CREATE TABLE {table} AS
        WITH given AS (FROM '{small_dir}/{table}.parquet')
        FROM given
        UNION ALL FROM given WHERE {key} IN (3, 4)
        UNION ALL SELECT * REPLACE (-{key} AS {key}) FROM given WHERE {key} IN (4, 5)
        UNION ALL BY NAME FROM (VALUES (NULL, NULL), (-1, '')) AS blank({key}, {content})
    """)
    connection.sql(f"CREATE TABLE benchmark AS FROM '{small_dir}/benchmark.parquet'")
    for name in (table, "benchmark"):
        connection.table(name).write_parquet(f"{tmp_path}/{name}.parquet")
    actual_df = job(spark, str(tmp_path))
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert_same_rows(collect_rows(actual_df), expected.fetchall())
