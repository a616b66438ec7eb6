"""Order-insensitive comparison of a Spark result with a DuckDB result.

Missing values (NULL, NaN, NA) compare equal to each other; numbers
compare with a relative tolerance.
"""

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame):
    return [tuple(_norm(x) for x in rec) for rec in df.astype(object).itertuples(index=False)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6), ""))
        else:
            out.append((2, 0, str(v)))
    return tuple(out)


def assert_same_rows(spark_df, duck_rel, rel=1e-6, abs_tol=1e-9):
    left = spark_df.toPandas()
    right = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"{len(left)} rows in Spark, {len(right)} in DuckDB"
    lrows = sorted(_rows(left), key=_key)
    rrows = sorted(_rows(right), key=_key)
    for a, b in zip(lrows, rrows):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
