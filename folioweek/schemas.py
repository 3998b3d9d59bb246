"""Fixed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividend", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
QUOTE_VALUES = ("open", "high", "low", "close", "adj_close", "volume", "dividend")

POSITIONS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("institution", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("product", T.StringType()),
    ]
)

WORKBOOKS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

RECIPIENTS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("recipient", T.StringType()),
    ]
)

WEEKLY_BARS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("week_start", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in QUOTE_VALUES]
)

OUTBOX = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("sender", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

WORKBOOK_POSITIONS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

# Columns every input promises to fill; checked before a job writes anything.
REQUIRED_NON_NULL = {
    "positions": ("portfolio_id", "asset_type"),
    "recipients": ("portfolio_id",),
    "quotes": ("symbol", "seq", "received_at"),
}
