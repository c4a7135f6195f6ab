"""Month labels derived from epoch seconds.

Labels are computed from the epoch day, so they are in UTC regardless of the session time zone. Timestamps outside
the years 1970 to 9999, such as milliseconds passed as seconds, yield null.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import date_from_unix_date, month, when, year

from shelfrank.functions.numbers import as_column

_SECONDS_PER_DAY = 86_400
_END_OF_9998 = 253_370_764_799
_END_OF_9999 = 253_402_300_799

_DATE_SQL = f"date_from_unix_date(int(seconds div {_SECONDS_PER_DAY}))"
_SQL_FUNCTIONS = {
    "calendar_month": (_END_OF_9999, f"year({_DATE_SQL})"),
    "week_year_month": (
        _END_OF_9998,
        f"year(date_add({_DATE_SQL}, 7 - dayofweek({_DATE_SQL})))",
    ),
}


def is_valid_timestamp(seconds: Column | str) -> Column:
    """Return whether the timestamp falls within the years 1970 to 9999."""
    return as_column(seconds).between(0, _END_OF_9999)


def to_year_month(seconds: Column | str) -> Column:
    """Return the year and month as one integer, such as 202412. Group by it first, then cast it to a string."""
    date = date_from_unix_date((as_column(seconds) / _SECONDS_PER_DAY).cast("int"))
    return when(is_valid_timestamp(seconds), year(date) * 100 + month(date))


def previous_year_month(year_month: Column) -> Column:
    """Return the previous calendar month as a ``yyyyMM`` integer."""
    return when(year_month % 100 == 1, year_month - 100 + 11).otherwise(year_month - 1)


def register_month_functions(spark: SparkSession) -> None:
    """Register ``calendar_month(seconds)`` and ``week_year_month(seconds)``, which return six-digit labels.

    The latter combines a date's calendar month with the year of the Saturday that ends its week, so 2021-12-26 is
    ``202212``. Both are SQL functions, which Catalyst inlines.
    """
    for name, (max_seconds, year_sql) in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(seconds BIGINT) RETURNS STRING RETURN "
            f"CASE WHEN seconds >= 0 AND seconds <= {max_seconds} THEN string({year_sql} * 100 + month({_DATE_SQL})) END"
        )
