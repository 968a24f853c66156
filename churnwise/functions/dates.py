"""Date parsing, recency and churn-label expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default signup year and month when the signup date is missing or invalid.
DEFAULT_SIGNUP_YEAR = 2020
DEFAULT_SIGNUP_MONTH = 1
CHURN_WINDOW_DAYS = 90

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def timestamp_ntz_lit(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def churn_cutoff(as_of, window_days: int = CHURN_WINDOW_DAYS) -> dt.datetime:
    """Midnight ``window_days`` before ``as_of``; orders before it are stale."""
    day = as_date(as_of) - dt.timedelta(days=window_days)
    return dt.datetime(day.year, day.month, day.day)


def parse_date_strict(text: Column) -> Column:
    """Text in exact ``yyyy-MM-dd`` form as a date; anything else is NULL.

    Invalid calendar days (``2021-02-30``), other layouts, empty text and
    padded text all become NULL without failing the job.
    """
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def signup_year(day: Column, default: int = DEFAULT_SIGNUP_YEAR) -> Column:
    return F.coalesce(F.year(day), F.lit(default)).cast("int")


def signup_month(day: Column, default: int = DEFAULT_SIGNUP_MONTH) -> Column:
    return F.coalesce(F.month(day), F.lit(default)).cast("int")


def churn_flag(last_order: Column, as_of, missing_is_churned: bool,
               window_days: int = CHURN_WINDOW_DAYS) -> Column:
    """1 when the last order is older than the cutoff, else 0.

    ``missing_is_churned`` decides the label of a customer with no dated
    order: the join-first report keeps them active, the pre-aggregated
    report and the feature extract count them as churned.
    """
    stale = last_order < timestamp_ntz_lit(churn_cutoff(as_of, window_days))
    if missing_is_churned:
        stale = last_order.isNull() | stale
    return F.when(stale, 1).otherwise(0).cast("int")


def calendar_days(last_order: Column, as_of) -> Column:
    """Calendar days from the last order's date to ``as_of``; 0 without an order."""
    return F.coalesce(F.datediff(date_lit(as_of), F.to_date(last_order)), F.lit(0)).cast("int")


def elapsed_days(last_order: Column, as_of) -> Column:
    """Whole 24-hour periods from the last order to ``as_of`` 00:00, truncated toward zero."""
    day = as_date(as_of)
    midnight = timestamp_ntz_lit(dt.datetime(day.year, day.month, day.day))
    return F.coalesce(F.timestamp_diff("DAY", last_order, midnight), F.lit(0)).cast("int")
