import datetime as dt
import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .appName("folioweek-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_dir(), "sf0.001")


QUOTE_COLS = "symbol string, ts timestamp_ntz, seq bigint, open double, high double, low double, close double, adj_close double, volume double, dividend double, received_at timestamp_ntz"
POS_COLS = "portfolio_id bigint, asset_type string, ticker string, quantity double, institution string, account string, product string"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def trade(symbol, when, seq, open_, close, dividend=0.0, adj=None, volume=100.0, received=None):
    """One quote row; prices high and low span open and close."""
    t = ts(when) if isinstance(when, str) else when
    open_, close = float(open_), float(close)
    dividend = None if dividend is None else float(dividend)
    adj = None if adj is None else float(adj)
    return (
        symbol, t, seq, open_, max(open_, close), min(open_, close), close,
        close if adj is None else adj, volume, dividend, received or t,
    )


def week_quotes(symbol, open_, close, dividend=0.0, monday="2024-01-08", seq0=0):
    """A Monday open print and a Friday close print for one symbol."""
    d = dt.date.fromisoformat(monday)
    fri = d + dt.timedelta(days=4)
    div = None if symbol.startswith("^") else dividend
    return [
        trade(symbol, f"{d} 10:00:00", seq0 + 1, open_, open_, 0.0 if div is not None else None),
        trade(symbol, f"{fri} 16:00:00", seq0 + 2, close, close, div),
    ]


def lot(pid, asset_type, ticker, quantity):
    return (pid, asset_type, ticker, quantity, "CORRETORA EXEMPLO S.A.", "12345-6", None)
