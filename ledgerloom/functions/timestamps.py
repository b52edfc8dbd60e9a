"""Order-time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.json_docs import is_object, text_value

# yyyy-MM-dd, T or space, HH:mm:ss, optional fraction, optional Z or +hh:mm / -hh:mm.
ORDER_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}:\d{2})?$"


def date_text(v: Column, path: str = "$.date") -> Column:
    """The order date as written: the ``$date`` string, or the plain string."""
    wrapped = F.try_variant_get(v, path + '["$date"]', "string")
    return F.when(is_object(v, path), wrapped).otherwise(text_value(v, path))


def parse_order_timestamp(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of an ISO order time; any offset is ignored.

    Text that is not a full date and time gives NULL, as do impossible dates.
    """
    day = F.regexp_extract(text, ORDER_TIME_PATTERN, 1)
    clock = F.regexp_extract(text, ORDER_TIME_PATTERN, 2)
    wall = F.concat_ws(" ", day, clock)
    return F.when(text.rlike(ORDER_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one wall time to a later one, rounded down."""
    return (end - start).cast("interval second").cast("bigint")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, date and ``HH:mm:ss`` text (seconds truncated) of a wall time."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "date": F.to_date(ts),
        "time": F.date_format(ts, "HH:mm:ss"),
    }
