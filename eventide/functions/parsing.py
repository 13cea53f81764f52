"""Column expressions that parse raw lines strictly, entirely inside the JVM.

Every function here returns a :class:`~pyspark.sql.Column`; none runs Python per row.
Rules:

* Integers are base-10, optionally signed, with white space around them ignored; anything
  else (fractions, letters, inner blanks, out-of-range values) gives null.
* Behaviour lines are separated by ``,``: field 1 user, 2 item, 3 category (32-bit), 4 behaviour as
  written, 5 epoch seconds. Five or more fields; later ones are ignored.
* Access-log lines split on single spaces (two spaces make an empty field): field 0 ip,
  1 user, 3 ``d/M/yyyy:H:m:s`` read as UTC, 5 method, 6 URL. Seven or more fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layout of a behaviour line: four integer fields around the behaviour text, the
# fifth field ending at a comma or at the end. Matched once per line, from its start only,
# so long trailing fields are never scanned.
_INT = r"\s*[+-]?[0-9]+\s*"
BEHAVIOR_LINE_PATTERN = rf"^{_INT},{_INT},{_INT},[^,]*,{_INT}(?:,|\z)"
# The same with numbers so short that none can be out of range, as in nearly every line.
_LONG, _SHORT, _SECONDS = (rf"\s*[+-]?[0-9]{{1,{digits}}}\s*" for digits in (18, 9, 12))
SHORT_BEHAVIOR_LINE_PATTERN = rf"^{_LONG},{_LONG},{_SHORT},[^,]*,{_SECONDS}(?:,|\z)"
# Day, month, hour, minute and second take one or two digits, the year four.
_LOG_TIME = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
LOG_TIME_PATTERN = rf"^{_LOG_TIME}\z"
# Seven or more space-separated fields (six spaces), with the time in the fourth.
ACCESS_LOG_LINE_PATTERN = rf"^[^ ]* [^ ]* [^ ]* {_LOG_TIME} [^ ]* [^ ]* "
# Epoch seconds that a TIMESTAMP can hold, as 64-bit microseconds.
MAX_EPOCH_S = (2 ** 63 - 1) // 1_000_000
MIN_EPOCH_S = -MAX_EPOCH_S

def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to TIMESTAMP, null where it cannot hold them."""
    return F.when(seconds.between(MIN_EPOCH_S, MAX_EPOCH_S), F.timestamp_seconds(seconds))


def field(line: Column, sep: str, k: int) -> Column:
    """Field ``k`` (from 1) of a separated line, cut out of the UTF-8 bytes without
    splitting the rest of the line (a correct field only when the line has ``k`` or more)."""
    return F.substring_index(F.substring_index(line, sep, k), sep, -1)


def behavior_struct(line: Column) -> Column:
    """Parse one behaviour line into a struct; ``valid`` tells whether all fields parsed.

    The layout is checked by one anchored regular expression; only lines with very long
    numbers need casts to reject those out of range (their trimming matches the pattern's white space).
    """
    user_id = field(line, ",", 1).try_cast("bigint")
    item_id = field(line, ",", 2).try_cast("bigint")
    category_id = field(line, ",", 3).try_cast("int")
    behavior = field(line, ",", 4)
    seconds = field(line, ",", 5).try_cast("bigint")
    ts = epoch_seconds_to_ts(seconds)
    valid = line.rlike(SHORT_BEHAVIOR_LINE_PATTERN) | (
        line.rlike(BEHAVIOR_LINE_PATTERN) & user_id.isNotNull() & item_id.isNotNull() & category_id.isNotNull() & ts.isNotNull())
    return F.struct(
        user_id.alias("user_id"), item_id.alias("item_id"), category_id.alias("category_id"),
        behavior.alias("behavior"), ts.alias("ts"), F.coalesce(valid, F.lit(False)).alias("valid"))


def log_date(text: Column) -> Column:
    """The date at the start of ``d/M/yyyy:H:m:s``, null if there is no such day."""
    date = F.substring_index(text, ":", 1)
    return F.concat_ws("-", field(date, "/", 3), field(date, "/", 2), field(date, "/", 1)).try_cast("date")


def log_time_to_ts(text: Column) -> Column:
    """A real calendar date-time ``d/M/yyyy:H:m:s`` read as UTC, else null.

    Put together from its numbers, which takes far less time than a date-time format.
    """
    hour, minute, second = (field(text, ":", k).try_cast("int") for k in (2, 3, 4))
    seconds = F.unix_date(log_date(text)).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    return F.when(text.rlike(LOG_TIME_PATTERN), F.timestamp_seconds(seconds))


def access_log_struct(line: Column) -> Column:
    """Parse one access-log line into a struct; ``valid`` tells whether it parsed."""
    time = field(line, " ", 4)
    valid = line.rlike(ACCESS_LOG_LINE_PATTERN) & log_date(time).isNotNull()
    return F.struct(
        field(line, " ", 1).alias("ip"), field(line, " ", 2).alias("user_id"), log_time_to_ts(time).alias("ts"),
        field(line, " ", 6).alias("method"), field(line, " ", 7).alias("url"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8 text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)
