"""folioweek: weekly portfolio-return analytics as Spark DataFrame transformations.

From market quotes and investor holdings (a positions table or uploaded
``.xlsx`` statements) the library computes weekly price bars, per-symbol
returns, value-weighted portfolio returns, comparisons with benchmark
indices, dividend yields and the best and worst performers, and renders
one HTML report per portfolio and week into an outbox table.

Every analytic is a ``DataFrame -> DataFrame`` function keyed by
``(portfolio_id, week_start)``; nothing is collected to the Spark driver and no
loop runs over portfolios or weeks of data.
"""

from folioweek.config import DEFAULT_BENCHMARKS, DEFAULT_END, DEFAULT_START

__all__ = ["DEFAULT_BENCHMARKS", "DEFAULT_END", "DEFAULT_START"]
