"""Reference SQL of the queries (DuckDB dialect), keyed by query name."""

from vaultline.operators.oracle_sql import ORACLES


def oracle_sql() -> dict[str, str]:
    return dict(ORACLES)
