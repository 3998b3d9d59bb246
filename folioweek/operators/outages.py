"""Trading hours without a quote of a symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioweek.functions.columns import weekday_of
from folioweek.sources.quotes import in_date_range


def _at(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def quote_outages(quotes: DataFrame, start, end, open_hour: int = 10, close_hour: int = 18) -> DataFrame:
    """Unbroken runs of trading hours in which a symbol that was quoted before fell silent.

    Trading hours are those from ``open_hour`` to ``close_hour`` on each weekday of the range on which anything was quoted in them; a
    day's last one is followed by the next day's first. ``silent_until`` is the start of the hour in which quotes resume, NULL if they don't.

    Quotes are reduced to one row per symbol and hour where they are read, so a symbol's window is never longer than the range.
    """
    hour = F.hour("ts")
    open_market = in_date_range(start, end) & (weekday_of("ts") < 5) & (hour >= open_hour) & (hour < close_hour)
    quoted = quotes.where(open_market).select("symbol", F.to_date("ts").alias("day"), hour.alias("hour")).distinct()

    # one row per day of the range
    in_order = Window.orderBy("day")
    sessions = quotes.where(open_market).select(F.to_date("ts").alias("day")).distinct()
    sessions = sessions.select(
        "day",
        F.lead("day").over(in_order).alias("next_day"),
        (F.row_number().over(in_order) - 1).alias("session"),
        F.count("*").over(Window.partitionBy()).alias("sessions"),
    )

    a_day = close_hour - open_hour
    place = F.col("session") * a_day + F.col("hour") - open_hour
    placed = quoted.join(F.broadcast(sessions), "day").withColumn("place", place)
    resumed = F.lead(F.struct("place", "day", "hour")).over(Window.partitionBy("symbol").orderBy("place"))
    gaps = placed.withColumn("resumed", resumed).withColumn(
        "hours", (F.coalesce("resumed.place", F.col("sessions") * a_day) - F.col("place") - 1).cast("long")
    )
    following = F.when(F.col("hour") + 1 < close_hour, _at(F.col("day"), F.col("hour") + 1)).otherwise(_at(F.col("next_day"), F.lit(open_hour)))
    return gaps.where(F.col("hours") > 0).select(
        "symbol", following.alias("silent_from"), _at(F.col("resumed.day"), F.col("resumed.hour")).alias("silent_until"), "hours"
    )
