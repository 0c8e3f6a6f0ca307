"""The regression over the fund panel against NumPy's least squares, on made-up months."""

import os

import numpy as np
import pytest

from monthline.plans import panel
from tests.conftest import data_root

COLUMNS = ["monthly_return", *panel.FACTORS.values()]


def fitted(values: np.ndarray) -> tuple:
    """n, intercept, the three coefficients and r2."""
    y, x = values[:, 0], np.column_stack([np.ones(len(values)), values[:, 1:]])
    scaled = x / np.linalg.norm(x, axis=0).clip(1e-300)
    if len(y) < 5 or np.linalg.matrix_rank(scaled, 1e-6) < 4:
        return len(y), *[None] * 5
    found = np.linalg.lstsq(x, y, rcond=None)[0]
    spread = ((y - y.mean())**2).sum()
    return len(y), *found, None if np.ptp(y) == 0 else 1 - ((y - x @ found)**2).sum() / spread


def assert_close(row, want):
    for got, value in zip(row, want):
        assert got == value if value is None or got is None else got == pytest.approx(value, rel=1e-6, abs=1e-9), (row, want)


def test_regression_equals_least_squares(spark):
    random = np.random.default_rng(5)
    months = {name: random.normal(size=(n, 4)) * [0.05, 0.04, 0.2, 0.01] for name, n in
              (("plain", 60), ("five", 5), ("four", 4), ("constant factor", 30), ("dependent", 30), ("constant return", 30))}
    months["constant factor"][:, 2] = 0.1
    months["dependent"][:, 3] = months["dependent"][:, 1] * 2 - months["dependent"][:, 2] + 0.3
    months["constant return"][:, 0] = 0.01
    rows = [(name, *map(float, r)) for name, table in months.items() for r in table] + [("plain", None, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "ticker string, " + ", ".join(f"{c} double" for c in COLUMNS)).repartition(5)
    got = {r.ticker: r[1:] for r in panel.factor_regression(table).collect()}
    assert got.keys() == months.keys()
    for name, values in months.items():
        assert_close(got[name], fitted(values))


def test_every_fund_has_a_row(spark):
    tables = os.path.join(data_root(), "sf0.01")
    months = panel.fund_month_panel(spark, tables).dropna(subset=COLUMNS).select("ticker", *COLUMNS).toPandas()
    got = panel.fund_factor_regression(spark, tables)
    assert got.columns == ["ticker", "n", "intercept", *panel.FACTORS, "r2"]
    rows = got.collect()
    assert len(rows) == panel.landing.funds(spark, tables).count()
    for r in rows:
        assert_close(r[1:], fitted(months[months.ticker == r.ticker][COLUMNS].to_numpy()))
