"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        s = pdf[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            pdf[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pd.to_datetime(pdf[c]).astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(hasattr(v, "isoformat") for v in s.dropna()[:5]):
            pdf[c] = pd.to_datetime(s)
    return pdf


def _sort_key(pdf: pd.DataFrame) -> pd.DataFrame:
    keyed = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_float_dtype(s):
            keyed[c] = s.round(4).astype(str)
        else:
            keyed[c] = s.astype(str)
    return keyed


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rtol: float = 1e-9, atol: float = 1e-6) -> None:
    actual, expected = normalize(actual), normalize(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        ka, ke = _sort_key(actual), _sort_key(expected)
        actual = actual.loc[ka.sort_values(list(ka.columns)).index].reset_index(drop=True)
        expected = expected.loc[ke.sort_values(list(ke.columns)).index].reset_index(drop=True)
    else:
        actual, expected = actual.reset_index(drop=True), expected.reset_index(drop=True)
    for c in actual.columns:
        a, e = actual[c], expected[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(e) and not (
                pd.api.types.is_bool_dtype(a) or pd.api.types.is_bool_dtype(e)):
            av, ev = a.astype(float).to_numpy(), e.astype(float).to_numpy()
            ok = np.isclose(av, ev, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {av[~ok][:5]} != {ev[~ok][:5]}"
        else:
            an = a.astype(object).where(a.notna(), None).tolist()
            en = e.astype(object).where(e.notna(), None).tolist()
            bad = [(x, y) for x, y in zip(an, en) if x != y]
            assert not bad, f"column {c}: {bad[:5]}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
