"""Shared defaults and helpers for locating the cluster's shared folder."""

from __future__ import annotations

import datetime as _dt
import uuid
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

# Default reporting range: the thirteen market weeks of the sample calendar.
DEFAULT_START = _dt.date(2025, 3, 3)
DEFAULT_END = _dt.date(2025, 5, 30)
# Benchmark indices the portfolio is compared with: Ibovespa and Dow Jones.
DEFAULT_BENCHMARKS = ("^BVSP", "^DJI")
# Exchange suffix that turns a B3 trading code into a quote symbol.
EXCHANGE_SUFFIX = ".SA"
# Label of the portfolio's own row in the benchmark comparison.
PORTFOLIO_LABEL = "CARTEIRA"
# Message fields of an outgoing report.
DEFAULT_SENDER = "relatorios@example.com"
REPORT_SUBJECT = "Rentabilidade da carteira na semana"
REPORT_CONTENT_TYPE = "text/html"
# A landed file may be this much older than the newest one and still be read by a stream. Spark's own
# default, a week, silently skips files that arrive later.
MAX_FILE_AGE = "3650d"


def as_date(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_datetime(value) -> _dt.datetime:
    """Accept a ``datetime``, ``date`` or ISO timestamp string."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def week_monday(d: _dt.date) -> _dt.date:
    """Monday of the ISO week holding ``d``."""
    return d - _dt.timedelta(days=d.weekday())


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or need a scratch table write below it. The setting
    is read from the session; when it is absent the caller must configure it
    (a machine-local folder is not safe on a cluster).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/folioweek/{name}/{uuid.uuid4().hex}"


# Tables that the running job has staged: pairs of session and path.
_staged: ContextVar[list | None] = ContextVar("staged", default=None)


def removes_staged_tables(job):
    """Decorator for a job that has written its results when it returns: what it staged is then removed.

    After a failure the staged tables stay. One may hold rows of a table that was being replaced.
    """

    @wraps(job)
    def run(*args, **kwargs):
        own: list = []
        outer = _staged.set(own)
        try:
            result = job(*args, **kwargs)
        finally:
            _staged.reset(outer)
        for spark, path in own:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Cuts the lineage of an intermediate that several outputs read, in one
    job (a reliable RDD checkpoint computes its input twice), and survives
    the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    if (staged := _staged.get()) is not None:
        staged.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)
