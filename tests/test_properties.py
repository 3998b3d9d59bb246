"""Laws of the portfolio aggregates, checked on generated holdings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folioweek.operators import portfolio as P

HOLD = "portfolio_id bigint, week_start date, asset_type string, ticker string, quantity double, return_pct double, close double, dividend double"
W = dt.date(2024, 1, 8)

lots = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.sampled_from(["Acoes", "ETF", "FII"]),
        st.sampled_from(["AAAA3", "BBBB4", "CCCC11", "DDDD11"]),
        st.floats(1, 1000, allow_nan=False).map(lambda x: round(x, 2)),
    ),
    min_size=1,
    max_size=25,
)
RET = {"AAAA3": 10.0, "BBBB4": -5.0, "CCCC11": 2.5, "DDDD11": -20.0}
CLOSE = {"AAAA3": 11.0, "BBBB4": 19.0, "CCCC11": 102.5, "DDDD11": 40.0}


def frame(spark, rows):
    data = [(p, W, a, t, q, RET[t], CLOSE[t], 0.0) for p, a, t, q in rows]
    return spark.createDataFrame(data, HOLD)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lots)
def test_weights_sum_to_one_and_return_is_bounded(spark, rows):
    h = frame(spark, rows)
    sums = P.position_contributions(h).groupBy("portfolio_id").agg(
        F.sum("weight").alias("w"), F.sum("contribution_pct").alias("c")
    )
    rets = {r.portfolio_id: r.return_pct for r in P.portfolio_return(h).collect()}
    for r in sums.collect():
        assert abs(r.w - 1.0) < 1e-9
        assert abs(r.c - rets[r.portfolio_id]) < 1e-9
    for pid, ret in rets.items():
        held = [RET[t] for p, _, t, _ in rows if p == pid]
        assert min(held) - 1e-9 <= ret <= max(held) + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lots, parts=st.integers(2, 4))
def test_splitting_lots_and_repartitioning_change_nothing(spark, rows, parts):
    split = [(p, a, t, q / 2) for p, a, t, q in rows for _ in range(2)]
    a = {r.portfolio_id: r.return_pct for r in P.portfolio_return(frame(spark, rows)).collect()}
    b = {r.portfolio_id: r.return_pct for r in P.portfolio_return(frame(spark, split).repartition(parts)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) < 1e-9
    inc_a = {r.portfolio_id: r.income for r in P.dividend_income(frame(spark, rows)).collect()}
    assert inc_a == {}
