"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import re

import duckdb

TABLES = ("feed_files", "invoice_lines", "landing_records", "scenarios", "completions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


_NUMBER = re.compile(r"-?[0-9][0-9,]*(?:\.[0-9]+)?")


def last_digit_apart(a: str, b: str) -> bool:
    """True when two texts differ only in numbers that are one unit of their last digit apart.

    That is how a value on a rounding tie comes out when one side rounds up and
    the other down; ``19,845.1`` and ``19,845.11`` count as one cent apart.
    """
    if _NUMBER.sub("#", a) != _NUMBER.sub("#", b):
        return False
    for x, y in zip(_NUMBER.findall(a), _NUMBER.findall(b)):
        if x == y:
            continue
        digits = max(len(x.partition(".")[2]), len(y.partition(".")[2]))
        if abs(float(x.replace(",", "")) - float(y.replace(",", ""))) > 10.0 ** -digits * 1.000001:
            return False
    return True


def same(a, b, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel, abs_) for k in a)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[dict]]:
    cols = df.columns
    return cols, [{c: _norm(r[c]) for c in cols} for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[dict]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    return [{c: _norm(v) for c, v in zip(names, row) if c in cols} for row in rel.fetchall()]


def _key(row: dict, keys: list[str]):
    return tuple((row[k] is None, str(row[k])) for k in keys)


def mismatches(spark_df, con, sql: str, keys: list[str], rel: float = 1e-9,
               tie_columns: tuple[str, ...] = (), tie_abs: float = 0.0) -> list[str]:
    """Differences between a Spark result and the oracle.

    ``tie_columns`` are rounded outputs: a text may differ by one last digit and
    a number by ``tie_abs``, which is how a value on a rounding tie can come out
    either way.
    """
    cols, got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if keys:
        g = {_key(r, keys): r for r in got}
        w = {_key(r, keys): r for r in want}
        if len(g) != len(got):
            problems.append("duplicate keys in result")
        for k in sorted(set(g) | set(w)):
            if k not in g or k not in w:
                problems.append(f"key {k} only in {'result' if k in g else 'oracle'}")
                continue
            for c in cols:
                a, b = g[k][c], w[k][c]
                if same(a, b, rel):
                    continue
                if c in tie_columns and isinstance(a, str) and isinstance(b, str) and last_digit_apart(a, b):
                    continue
                if c in tie_columns and isinstance(a, float) and same(a, b, 0.0, tie_abs):
                    continue
                problems.append(f"{k} {c}: {str(a)[:120]} != {str(b)[:120]}")
    else:
        for i, (a, b) in enumerate(zip(got, want)):
            for c in cols:
                if not same(a[c], b[c], rel):
                    problems.append(f"row {i} {c}: {a[c]} != {b[c]}")
    return problems
