"""Every query with reference SQL gives the same rows as that SQL, at two scales and on odd data."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, spark_rows, sql_rows
from vaultline import jobs
from vaultline.oracles import oracle_sql

ORACLES = oracle_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = data_dir / folder
    got = spark_rows(getattr(jobs, name)(spark, str(path)))
    want = sql_rows(duck(path), ORACLES[name])
    assert got == want, diff(got, want)
