"""Every job with a SQL statement returns exactly the rows the statement
gives over the same tables, on a regular sample and on the odd copy."""

from __future__ import annotations

import pytest

from compare import duck_rows, same_rows, spark_rows
from conftest import data_dir, duck_for
from jobs import job
from shelfrank.plans import sql_statements

STATEMENTS = sql_statements()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, dataset, name):
    tables_dir = data_dir(dataset)
    cols, got = spark_rows(job(name)(spark, tables_dir))
    con = duck_for(tables_dir)
    want_cols, want = duck_rows(con, STATEMENTS[name])
    assert cols == want_cols
    ok, detail = same_rows(got, want)
    assert ok, detail
