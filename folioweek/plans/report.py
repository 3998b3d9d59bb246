"""The weekly report as one lazy plan over positions and quotes.

Bars are computed once for the held symbols and the benchmarks, joined to
positions once to give ``holdings``, and every section derives from it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioweek.config import DEFAULT_BENCHMARKS, materialize
from folioweek.operators import bars as B
from folioweek.operators import holdings as H
from folioweek.operators import portfolio as P
from folioweek.operators import render as R
from folioweek.operators import reports as RP
from folioweek.sources.quotes import held_symbols


@dataclass
class WeeklyReport:
    """All frames of a weekly report over ``[start, end]``.

    ``complete='symbol'`` drops only a ticker's own rows in a week it has no
    complete bar; ``complete='portfolio'`` keeps a portfolio-week only when
    every ticker it holds is priced, and compares it with the indices only in
    weeks where every benchmark is priced.
    """

    positions: DataFrame
    quotes: DataFrame
    start: object
    end: object
    benchmarks: tuple = DEFAULT_BENCHMARKS
    complete: str = "symbol"
    restrict_to_held: bool = True
    deduplicated: bool = False

    def __post_init__(self):
        if self.complete not in ("symbol", "portfolio"):
            raise ValueError("complete must be 'symbol' or 'portfolio'")

    @cached_property
    def bars(self) -> DataFrame:
        """Bars of the held symbols (all quoted symbols with ``restrict_to_held=False``)."""
        bars = B.weekly_bars(self.quotes, self.start, self.end, deduplicated=self.deduplicated)
        if self.restrict_to_held:  # after the bars are built: they are few, the quotes many
            bars = bars.join(held_symbols(self.positions), "symbol", "left_semi")
        return bars

    def with_written_bars(self) -> "WeeklyReport":
        """The same report with its bars written once, for results that read them in several branches."""
        other = replace(self)
        other.__dict__["bars"] = materialize(self.bars, "report-bars")
        return other

    @cached_property
    def priced(self) -> DataFrame:
        return B.priced_bars(self.bars)

    @cached_property
    def index_returns(self) -> DataFrame:
        """Benchmark returns from their own scan: the symbol filter reaches the Parquet reader."""
        q = self.quotes.where(F.col("symbol").isin(list(self.benchmarks)))
        bars = B.weekly_bars(q, self.start, self.end, deduplicated=self.deduplicated)
        return B.index_returns(bars, self.benchmarks)

    @cached_property
    def symbol_holdings(self) -> DataFrame:
        return H.holding_returns(self.positions, self.priced)

    @cached_property
    def complete_weeks(self) -> DataFrame:
        return H.complete_weeks(self.positions, self.symbol_holdings)

    @cached_property
    def holdings(self) -> DataFrame:
        if self.complete == "portfolio":
            return H.all_or_nothing(self.symbol_holdings, self.complete_weeks)
        return self.symbol_holdings

    @cached_property
    def distinct_holdings(self) -> DataFrame:
        """Holdings for the tables that list each one once: repeated lots are combined before they are spread over the weeks."""
        lots = self.positions.select("portfolio_id", "asset_type", "ticker").distinct()
        holdings = H.holding_returns(lots, self.priced)
        return H.all_or_nothing(holdings, self.complete_weeks) if self.complete == "portfolio" else holdings

    @cached_property
    def keys(self) -> DataFrame:
        return self.holdings.select("portfolio_id", "week_start").distinct()

    @cached_property
    def portfolio_returns(self) -> DataFrame:
        return P.portfolio_return(self.holdings)

    @cached_property
    def summary(self) -> DataFrame:
        return RP.benchmark_report(self.portfolio_returns, self.index_returns, self.benchmarks, self.complete == "portfolio")

    @cached_property
    def dividends(self) -> DataFrame:
        return RP.dividend_report(self.distinct_holdings)

    @cached_property
    def movers(self) -> DataFrame:
        return RP.movers_report(self.distinct_holdings)

    @cached_property
    def holdings_table(self) -> DataFrame:
        return RP.holdings_report(self.distinct_holdings)

    @cached_property
    def contents(self) -> DataFrame:
        """What each report shows, one row per portfolio-week; everything rendered derives from it."""
        groups = RP.holding_groups(self.holdings)
        return R.report_contents(groups, self.index_returns, self.benchmarks, self.complete == "portfolio")

    @cached_property
    def rows(self) -> DataFrame:
        return R.section_rows(self.contents)

    def cells(self) -> DataFrame:
        return R.rendered_cells(self.rows)

    def sections_html(self) -> DataFrame:
        return R.report_sections_html(self.contents)

    def body(self, style: str = "") -> DataFrame:
        return R.weekly_report_body(self.contents, self.start, self.end, style)
