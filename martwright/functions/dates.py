"""Timestamp, period and reporting calendar helpers, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_sql(moment: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` SQL literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'"


def time_literal(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal column; ``F.lit`` would apply the system time zone."""
    return expr(time_sql(moment))


def to_utc_timestamp_ntz(column_name: str) -> Column:
    """Convert a timestamp column to ``TIMESTAMP_NTZ`` in UTC."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({column_name}), TIMESTAMP_NTZ '1970-01-01')"
    )


def with_order_period(orders_df: DataFrame) -> DataFrame:
    """Add ``order_period``, the calendar quarter of ``order_dt``, like ``2023_Q1``."""
    return orders_df.withColumn(
        "order_period", expr("year(order_dt) || '_Q' || quarter(order_dt)")
    )


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the star schema and reports."""

    first_day: date
    last_day: date

    def covers(self, column_name: str) -> Column:
        """Return a filter for the date range that supports Parquet predicate pushdown."""
        return expr(
            f"{column_name} >= DATE '{self.first_day}' AND {column_name} <= DATE '{self.last_day}'"
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with the date in ``order_dt``."""
        offsets_df = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        return offsets_df.selectExpr(
            f"date_add(DATE '{self.first_day}', int(id)) AS order_dt"
        )

    def month_starts(self) -> Column:
        """Return an array column with the first day of every month."""
        return self._starts("month", 1)

    def quarter_starts(self) -> Column:
        """Return an array column with the first day of every quarter."""
        return self._starts("quarter", 3)

    def _starts(self, unit: str, step_months: int) -> Column:
        start_sql = f"trunc(DATE '{self.first_day}', '{unit}')"
        return expr(
            f"sequence({start_sql}, DATE '{self.last_day}', INTERVAL {step_months} MONTHS)"
        )


CALENDAR = Calendar(date(2022, 1, 1), date(2025, 12, 31))
