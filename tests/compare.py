"""Comparing a Spark result with an expected table, as multisets of rows with float tolerance."""

import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row):
    return tuple(
        (0, 0.0, "") if v is None
        else (1, round(float(v), 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
        else (2, 0.0, str(v))
        for v in row
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-7, abs_tol: float = 1e-7):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                ok = x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
                ok = ok or (x is None and y is None)
            else:
                ok = (x == y) or (x is None and y is None)
            assert ok, f"row {i} column {actual.columns[j]}: {x!r} != {y!r}\nactual {ra}\nexpected {re_}"
