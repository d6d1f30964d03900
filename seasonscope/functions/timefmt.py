"""Instants and calendar years in UTC, independent of the session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_instant(text: Column) -> Column:
    """Read ISO-8601 text as an instant.

    Text with an offset keeps it (``2024-01-01T00:30:00+09:00`` is 15:30 UTC on
    the previous day); a date without a time is midnight UTC; text that is no
    valid instant, such as month 00, a year alone or a time alone, gives NULL.
    """
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    no_offset = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
    normalised = (F.when(date_only, F.concat(text, F.lit("T00:00:00+00:00")))
                  .when(no_offset, F.concat(text, F.lit("+00:00")))
                  .otherwise(text))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([T ]|$)"), F.try_to_timestamp(normalised))


def year_start(year: int) -> Column:
    """First instant of a calendar year in UTC."""
    return F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def in_utc_year(ts: Column, year: int) -> Column:
    """Half-open range test, which Parquet can push down, unlike ``year(ts) = y``."""
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session zone."""
    return F.year(F.to_utc_timestamp(ts, _session_zone()))


def utc_year_text(ts: Column) -> Column:
    """Four-digit UTC year as text, NULL for a NULL instant."""
    return F.date_format(F.to_utc_timestamp(ts, _session_zone()), "yyyy")
