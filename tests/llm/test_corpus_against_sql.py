"""Corpus operators whose result SQL can state, over the stored tables."""

import duckdb
import pytest

from basketflow.llm import jobs, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{folder}/documents.parquet')")
    expected = con.execute(reference_sql.EXACT_COPIES).fetchall()
    got = [tuple(r) for r in jobs.exact_copies(spark, f"{data_root}/{folder}").collect()]
    assert sorted(got) == sorted(expected)
