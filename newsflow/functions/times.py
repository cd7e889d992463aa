"""Time parsing and arithmetic for article, bar, page and feed timestamps.

Wall-clock times are ``timestamp_ntz`` so the session time zone never shifts them;
instants (feed polls, fetch times) stay ``timestamp``.  Every parser returns null on
bad input instead of failing the job, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names accepted in bylines, full and abbreviated, mapped to month numbers.
_MONTHS = {
    "January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6,
    "July": 7, "August": 8, "September": 9, "October": 10, "November": 11, "December": 12,
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "Jun": 6, "Jul": 7, "Aug": 8,
    "Sep": 9, "Sept": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}
# Month abbreviations in the wire's revision stamps.
_ABBR_MONTHS = {"Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
                "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(name: Column, table: dict[str, int]) -> Column:
    mapping = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, name)


def _ntz(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Build a ``timestamp_ntz`` from parts; impossible dates give null."""
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def parse_news_time(text: Column | str) -> Column:
    """ISO-style article time to wall clock: ``yyyy-M-d[( |T)H:m[:s[.f]]]``, else null.

    One pattern test guards the form; the conversion is a plain cast to
    ``timestamp_ntz``, which never looks at the session time zone.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    pat = r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$"
    return F.when(t.rlike(pat), F.translate(t, "T", " ").try_cast("timestamp_ntz"))


def bar_timestamp(day: Column | str, time: Column | str) -> Column:
    """A bar's ``yyyy-MM-dd`` day and ``H:mm[:ss]`` time as one wall-clock timestamp.

    ``9:31`` reads as 09:31:00.  Null when either part is null or does not parse; a null
    time never becomes midnight.
    """
    joined = F.concat(_col(day), F.lit(" "), _col(time))
    pat = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}(?::\d{2})?$"
    return F.when(joined.rlike(pat), joined.try_cast("timestamp_ntz"))


def parse_us_time(text: Column | str) -> Column:
    """``M/d/yyyy H:mm:ss`` (one- or two-digit month, day and hour) to wall clock, else null."""
    t = _col(text)
    pat = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"

    def g(i: int) -> Column:
        return F.regexp_extract(t, pat, i).try_cast("int")

    return F.when(t.rlike(pat), _ntz(g(3), g(1), g(2), g(4), g(5), g(6).cast("decimal(16,6)")))


def us_date_text(day: Column | str) -> Column:
    """Rewrite a ``yyyy-MM-dd`` day as ``MM/dd/yyyy``."""
    d = _col(day)
    pat = r"^(\d{4})-(\d{2})-(\d{2})$"
    return F.when(
        d.rlike(pat),
        F.concat_ws("/", F.regexp_extract(d, pat, 2), F.regexp_extract(d, pat, 3), F.regexp_extract(d, pat, 1)),
    )


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``, session zone aside."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)


def to_zone_wall_clock(instant: Column | str, zone: str) -> Column:
    """An instant as the wall clock of ``zone`` (``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def parse_wire_time(text: Column | str, tz: str | None = None) -> Column:
    """The wire's UTC revision stamp ``Tue Mar 07 15:14:55 UTC 2023`` as an Eastern minute.

    Seconds are dropped.  By default four hours are subtracted; with ``tz`` the UTC time
    is converted to that zone's wall clock instead.  Empty or malformed text gives null.
    """
    t = _col(text)
    pat = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{1,2}):(\d{2}):(\d{2}) [A-Za-z]+ (\d{4})$"

    def g(i: int) -> Column:
        return F.regexp_extract(t, pat, i)

    utc = _ntz(
        g(6).try_cast("int"),
        _month_number(g(1), _ABBR_MONTHS),
        g(2).try_cast("int"),
        g(3).try_cast("int"),
        g(4).try_cast("int"),
        F.lit(0).cast("decimal(16,6)"),
    )
    utc = F.when(t.rlike(pat), utc)
    if tz is None:
        return F.timestamp_add("HOUR", F.lit(-4), utc)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def parse_byline_time(text: Column | str) -> Column:
    """Journal bylines like ``Updated March 7, 2023 1:05 p.m. ET`` as wall clock.

    A leading ``Updated `` and a trailing `` ET`` are optional; dots are dropped; full
    and abbreviated month names are accepted.  ``12:05 a.m.`` is 00:05.
    """
    t = _col(text)
    s = F.regexp_replace(t, r"^Updated ", "")
    s = F.regexp_replace(s, r"\.", "")
    s = F.regexp_replace(s, r" ET$", "")
    pat = r"^([A-Z][a-z]+) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}) ([ap]m)$"

    def g(i: int) -> Column:
        return F.regexp_extract(s, pat, i)

    h12 = g(4).try_cast("int")
    hour = F.when(h12 == 12, F.lit(0)).otherwise(h12) + F.when(g(6) == "pm", F.lit(12)).otherwise(F.lit(0))
    ts = _ntz(
        g(3).try_cast("int"),
        _month_number(g(1), _MONTHS),
        g(2).try_cast("int"),
        hour,
        g(5).try_cast("int"),
        F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(s.rlike(pat) & (h12 >= 1) & (h12 <= 12), ts)


def add_minutes(ts: Column | str, minutes: int | Column) -> Column:
    """Wall-clock offset in minutes, ignoring market close, date change and zones."""
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_add("MINUTE", m, _col(ts))
