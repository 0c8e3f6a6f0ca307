"""Properties: compounding equals the price ratio, rebasing starts at 100, layout changes nothing."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthline.operators.prices import monthly_prices
from monthline.operators.timeseries import rebase_to_first, trailing_compound
from monthline.sources import landing
from tests.compare import normalized

D = dt.date
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices_strategy = st.lists(st.floats(min_value=0.5, max_value=500, allow_nan=False), min_size=2, max_size=14)


def month_end(i):
    y, m = divmod(i, 12)
    first_next = D(2019 + y + (m + 1) // 12, (m + 1) % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def quote_rows(closes, fetch_id=1):
    return [(fetch_id, dt.datetime(2027, 1, 1), "T", month_end(i), None, None, None, c, None)
            for i, c in enumerate(closes)]


@SETTINGS
@given(closes=prices_strategy, n=st.integers(min_value=1, max_value=6))
def test_compounding_equals_price_ratio(spark, closes, n):
    monthly = monthly_prices(spark.createDataFrame(quote_rows(closes), landing.QUOTE_LANDINGS))
    rets = monthly.where("monthly_return IS NOT NULL")
    got = {r.period_date: r.compound for r in
           trailing_compound(rets, ["ticker"], "period_date", "monthly_return", n).collect()}
    for k in range(1, len(closes)):
        want = closes[k] / closes[k - n] - 1 if k - n >= 0 else None
        value = got[month_end(k)]
        assert (value is None) if want is None else abs(value - want) < 1e-9 * max(1.0, abs(want))


@SETTINGS
@given(closes=prices_strategy)
def test_rebased_series_starts_at_100(spark, closes):
    monthly = monthly_prices(spark.createDataFrame(quote_rows(closes), landing.QUOTE_LANDINGS))
    rows = rebase_to_first(monthly, ["ticker"], "period_date", "adj_close").orderBy("period_date").collect()
    assert rows[0].indexed == 100.0
    assert all(abs(r.indexed - r.adj_close / closes[0] * 100) < 1e-9 * r.indexed for r in rows)


@SETTINGS
@given(closes=prices_strategy, parts=st.integers(min_value=1, max_value=7), seed=st.integers(0, 1000))
def test_row_order_and_partitions_change_nothing(spark, closes, parts, seed):
    rows = quote_rows(closes) + quote_rows([c * 1.01 for c in closes], fetch_id=2)
    base = spark.createDataFrame(rows, landing.QUOTE_LANDINGS)
    shuffled = base.orderBy(base.trade_date.desc()).repartition(parts)
    random.Random(seed).shuffle(rows)
    reordered = spark.createDataFrame(rows, landing.QUOTE_LANDINGS).repartition(parts)
    want = normalized(monthly_prices(base).collect(), 12)
    assert normalized(monthly_prices(shuffled).collect(), 12) == want
    assert normalized(monthly_prices(reordered).collect(), 12) == want
