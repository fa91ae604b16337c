import math

import duckdb

TABLES = ("home_sales", "pending_sales", "sale_corrections", "attributes", "attribute_levels")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_rows_equal(got, want, rel=1e-9):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def columns_entering(df, step: str) -> list[str]:
    """Names of the columns that the first such step of the optimized plan reads."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != step:
        plan = plan.children().head()
    columns = plan.children().head().output()
    return [columns.apply(i).name() for i in range(columns.size())]
