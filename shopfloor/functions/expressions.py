"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions import rules

# Wire timestamp: date, 'T', time, '.', 3 or 6 fraction digits, 'Z'.
WIRE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.(\d{3}|\d{6})Z$"

US_PER_S = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wire_ts(c) -> Column:
    """Parse a wire timestamp into a UTC instant; NULL unless it has the
    exact wire form and names a real instant. The pattern check comes
    first, so the fast ISO cast (which reads the 'Z' designator, whatever
    the session time zone) only sees text of the one allowed shape."""
    s = col(c)
    return F.when(s.rlike(WIRE_TS_PATTERN), s.try_cast("timestamp"))


def format_wire_ts(c) -> Column:
    """Format an instant as the wire text YYYY-MM-DDTHH:MM:SS.ffffffZ in UTC."""
    return F.date_format(F.to_utc_timestamp(col(c), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_date(c) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / F.lit(86400)).cast("int"))


def normalize_status(c) -> Column:
    """Trim and lower-case a status and map the old spelling to 'maintenance'."""
    s = F.lower(F.trim(col(c)))
    return F.when(s == rules.WIRE_MAINTENANCE, F.lit("maintenance")).otherwise(s)


def epoch_us(c) -> Column:
    return F.unix_micros(col(c))


def seconds_between(end, start) -> Column:
    """Seconds from start to end as a double, exact to the microsecond."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(US_PER_S))


def floor_instant(c, width_s: int, offset_s: int = 0) -> Column:
    """Start of the aligned [start, start + width) interval holding the
    instant; intervals are aligned to the epoch shifted by offset_s."""
    w = width_s * US_PER_S
    o = offset_s * US_PER_S
    us = F.unix_micros(col(c)) - F.lit(o)
    start = us - F.pmod(us, F.lit(w)) + F.lit(o)
    return F.timestamp_micros(start)


def bucket_id(c, width_s: int) -> Column:
    """Integer id of the aligned time bucket of an instant."""
    return F.floor(F.unix_micros(col(c)) / F.lit(width_s * US_PER_S)).cast("long")


# Clock shifts: 8-hour UTC windows starting 06:00, 14:00 and 22:00.
SHIFT_WIDTH_S = 8 * 3600
SHIFT_OFFSET_S = 6 * 3600
HOUR_S = 3600


def shift_start(c) -> Column:
    return floor_instant(c, SHIFT_WIDTH_S, SHIFT_OFFSET_S)


def shift_no(start) -> Column:
    """1 for the 06:00 shift, 2 for 14:00, 3 for 22:00."""
    h = F.pmod(F.unix_seconds(col(start)), F.lit(86400)) / F.lit(3600)
    return F.when(h == 6, 1).when(h == 14, 2).when(h == 22, 3).cast("int")


def round_half_up(c, places: int = 2) -> Column:
    """Round half away from zero (Spark's round), as the statistics report."""
    return F.round(col(c), places)


def wear(hours) -> Column:
    """Wear from 0 to 1 after so many running hours; unknown hours give null."""
    return F.when(col(hours).isNotNull(), F.least(F.lit(1.0), col(hours) / F.lit(rules.WEAR_HOURS)))


def is_reset_frame(prefix: str = "") -> Column:
    """An all-zero reset frame: every reading and operating_hours equal 0."""
    cols = ["temperature", "vibration", "speed_rpm", "pressure", "power_consumption", "operating_hours"]
    cond = None
    for c in cols:
        e = F.col(prefix + c) == 0
        cond = e if cond is None else (cond & e)
    return F.coalesce(cond, F.lit(False))


def literal_map(d: dict) -> Column:
    """A literal MAP column from a Python dict; constant-folded by Catalyst."""
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def reason_key(c) -> Column:
    """Reason text cut before its first ': ' (appended operator notes) and
    trimmed; NULL becomes '(none)'."""
    r = col(c)
    cut = F.when(F.instr(r, ": ") > 0, F.substring_index(r, ": ", 1)).otherwise(r)
    return F.coalesce(F.trim(cut), F.lit("(none)"))
