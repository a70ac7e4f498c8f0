"""Text date keys: ``yyyyMMdd`` for days and ``yyyyMMddHH`` for hours.

Keys stay text because that is how warehouses partition by day and hour. All
arithmetic here is zone-free: a key is split into a calendar day and an hour, and
moved with whole-day and whole-hour steps, so no session time zone or daylight
saving shift can change a result.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "day"
HOUR = "hour"

# Window used when a rule stores none: every day from 2020-01-01 to 9999-12-31.
DEFAULT_WINDOW = ("20200101", "99991231")


def normalize_date_key(col: Column) -> Column:
    """Remove every '-' and '/' so '2024-03-05', '2024/03/05' and '20240305' agree."""
    return F.translate(col, "-/", "")


def _to_day(text: Column) -> Column:
    return F.call_function("try_to_date", text, F.lit("yyyyMMdd"))


def day_key_is_valid(key: Column) -> Column:
    """True for eight digits that name a real calendar day."""
    day = _to_day(key)
    return F.coalesce(
        key.rlike(r"^[0-9]{8}\z") & (F.date_format(day, "yyyyMMdd") == key), F.lit(False)
    )


def hour_key_is_valid(key: Column) -> Column:
    """True for ten digits: a real calendar day followed by an hour 00 to 23."""
    return F.coalesce(
        key.rlike(r"^[0-9]{10}\z")
        & day_key_is_valid(F.substring(key, 1, 8))
        & (F.substring(key, 9, 2).cast("int") <= 23),
        F.lit(False),
    )


def key_granularity(key: Column) -> Column:
    """'day' or 'hour' for a valid key, NULL for anything else."""
    return F.when(day_key_is_valid(key), F.lit(DAY)).when(hour_key_is_valid(key), F.lit(HOUR))


def shift_date_key(key: Column, periods: int = -1) -> Column:
    """Move a key by whole periods along the calendar, keeping its form.

    Day keys move by days (``20240301`` back one is ``20240229``); hour keys move by
    hours (``2024030100`` back one is ``2024022923``). Invalid keys give NULL.
    """
    day_shifted = F.date_format(F.date_add(_to_day(key), F.lit(periods)), "yyyyMMdd")
    hours = F.substring(key, 9, 2).cast("int") + F.lit(periods)
    base = _to_day(F.substring(key, 1, 8))
    hour_day = F.date_add(base, F.floor(hours / F.lit(24)).cast("int"))
    hour_shifted = F.concat(
        F.date_format(hour_day, "yyyyMMdd"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0")
    )
    return F.when(day_key_is_valid(key), day_shifted).when(hour_key_is_valid(key), hour_shifted)


# ---------------------------------------------------------------------------
# Window bounds known on the driver (two strings per rule) are checked in Python.


@dataclass(frozen=True)
class Window:
    """An inclusive, validated window of day or hour keys."""

    start: str
    end: str
    granularity: str

    @property
    def periods(self) -> int:
        """Number of days or hours from start to end, both included."""
        return period_index(self.end, self.granularity) - period_index(self.start, self.granularity) + 1

    def shifted(self, periods: int = -1) -> Window:
        """The same window moved by whole periods (one day or one hour each)."""
        return Window(
            shift_key(self.start, periods), shift_key(self.end, periods), self.granularity
        )


def parse_key(text: str | None) -> tuple[str, str] | None:
    """(normalized key, granularity) for a valid day or hour text, else None."""
    if text is None:
        return None
    key = text.replace("-", "").replace("/", "")
    if not key.isascii() or not key.isdigit():
        return None
    try:
        if len(key) == 8:
            _dt.datetime.strptime(key, "%Y%m%d")
            return key, DAY
        if len(key) == 10 and int(key[8:]) <= 23:
            _dt.datetime.strptime(key[:8], "%Y%m%d")
            return key, HOUR
    except ValueError:
        return None
    return None


def make_window(start: str | None, end: str | None) -> Window:
    """Validate two bounds into a window, or raise ValueError saying why not."""
    a, b = parse_key(start), parse_key(end)
    if a is None or b is None:
        raise ValueError(f"window bounds are not day or hour keys: {start!r}, {end!r}")
    if a[1] != b[1]:
        raise ValueError(f"window mixes day and hour keys: {start!r}, {end!r}")
    if a[0] > b[0]:
        raise ValueError(f"window is reversed: {start!r} > {end!r}")
    return Window(a[0], b[0], a[1])


def period_index(key: str, granularity: str) -> int:
    """Days (or hours) since 0001-01-01 for a valid key."""
    day = _dt.date(int(key[:4]), int(key[4:6]), int(key[6:8])).toordinal()
    return day if granularity == DAY else day * 24 + int(key[8:10])


def shift_key(key: str, periods: int) -> str:
    """Python twin of :func:`shift_date_key` for bounds held on the driver."""
    parsed = parse_key(key)
    if parsed is None:
        raise ValueError(f"not a day or hour key: {key!r}")
    key, gran = parsed
    if gran == DAY:
        return (_dt.date.fromordinal(period_index(key, DAY) + periods)).strftime("%Y%m%d")
    total = period_index(key, HOUR) + periods
    day, hour = divmod(total, 24)
    return _dt.date.fromordinal(day).strftime("%Y%m%d") + f"{hour:02d}"


def calendar_spine(spark: SparkSession, window: Window, column: str = "period") -> DataFrame:
    """One row per day or hour of the window, as text keys, generated on the executors."""
    n = window.periods
    parts = max(1, min(n // 100_000 + 1, 10_000))
    ids = spark.range(0, n, 1, parts)
    if window.granularity == DAY:
        start = F.to_date(F.lit(window.start), "yyyyMMdd")
        key = F.date_format(F.date_add(start, F.col("id").cast("int")), "yyyyMMdd")
    else:
        start = F.to_date(F.lit(window.start[:8]), "yyyyMMdd")
        hours = F.col("id") + F.lit(int(window.start[8:10]))
        day = F.date_add(start, F.floor(hours / F.lit(24)).cast("int"))
        hour = F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0")
        key = F.concat(F.date_format(day, "yyyyMMdd"), hour)
    return ids.select(key.alias(column))
