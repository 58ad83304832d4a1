"""Calendar arithmetic, for job parameters and for columns."""

import calendar
from datetime import date, timedelta

_MICROS_PER_DAY = 86_400_000_000


def add_months(day: date, months: int) -> date:
    """The same day some months later, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def closed_month_cutoff(as_of: date) -> date:
    """Months that start before this day are closed: the month's end, two months back, plus a day."""
    month_end = as_of.replace(day=calendar.monthrange(as_of.year, as_of.month)[1])
    return add_months(month_end, -2) + timedelta(days=1)


def month_diff(earlier: str, later: str) -> str:
    """Calendar months from one month start to another."""
    return f"int(months_between({later}, {earlier}))"


def to_utc_date(timestamp: str) -> str:
    """The UTC day of a timestamp, whatever the session's time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"


def parse_iso_date(text: str) -> str:
    """The date that is written exactly as yyyy-MM-dd; null for any other text."""
    return rf"if({text} RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', try_cast({text} AS date), NULL)"


def format_year_month(day: str) -> str:
    """A date's month, written yyyy-MM."""
    return f"date_format({day}, 'yyyy-MM')"
