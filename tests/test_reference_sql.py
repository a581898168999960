"""Each query with a reference SQL statement returns the same rows as the
statement run by DuckDB over the same tables."""

import os

import pytest

from fundlens import jobs
from fundlens.plans import reference_sql

from compare import duck, rows_equal

STATEMENTS = reference_sql.all_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.sql(STATEMENTS[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = rel.fetchall()
    ok, why = rows_equal(got, want)
    assert ok, why
