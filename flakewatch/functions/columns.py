"""Scalar column expressions, all native so they stay inside whole-stage code generation.

Every time-of-day or calendar function here works on epoch seconds, so results are
in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSED = "Passed"
FAILED = "Failed"

# Severity thresholds for scores: strictly above the first is red, strictly above
# the second is yellow, anything else green.
RED_ABOVE = 0.40
YELLOW_ABOVE = 0.15

# Weights of flip, duration and time score in the composite score.
DEFAULT_WEIGHTS = (0.6, 0.2, 0.2)

# A JUnit ``time`` attribute that counts as a finite number of seconds: optional
# sign, digits with an optional fraction, optional exponent, surrounding blanks.
DECIMAL_SECONDS = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passed_flag(status: str | Column = "status") -> Column:
    """True when the status is exactly ``Passed`` (case-sensitive)."""
    return col(status) == F.lit(PASSED)


def failed_flag(status: str | Column = "status") -> Column:
    """True when the status is exactly ``Failed`` (case-sensitive)."""
    return col(status) == F.lit(FAILED)


def case_status(has_failure: str | Column) -> Column:
    """``Failed`` when a case has a direct ``failure`` child, otherwise ``Passed``.

    Error and skipped cases therefore count as passed.
    """
    return F.when(col(has_failure), F.lit(FAILED)).otherwise(F.lit(PASSED))


def valid_seconds(time_text: str | Column) -> Column:
    """True when a ``time`` attribute is absent or a finite number of seconds."""
    t = col(time_text)
    as_double = t.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return t.isNull() | (t.rlike(DECIMAL_SECONDS) & finite)


def duration_millis(time_text: str | Column) -> Column:
    """Seconds given as text to milliseconds, truncated toward zero; 0 when absent.

    The product is taken in doubles, so ``1.001`` gives 1000, as a binary double does.
    """
    t = col(time_text)
    millis = t.try_cast("double") * F.lit(1000.0)
    return F.when(t.isNull(), F.lit(0).cast("bigint")).otherwise(millis.try_cast("bigint"))


def iso_instant(text: str | Column) -> Column:
    """An ISO-8601 timestamp honouring its offset; null when absent, empty or unparseable."""
    return F.try_to_timestamp(F.nullif(F.trim(col(text)), F.lit("")))


def _floor_div(micros: Column, unit: int) -> Column:
    """Exact floor division of a bigint by ``unit``, in integers."""
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("bigint")


def epoch_hour(ts: str | Column) -> Column:
    """Whole hours since the epoch, in UTC; null for a null timestamp."""
    return _floor_div(F.unix_micros(col(ts)), 3_600_000_000)


def epoch_day(ts: str | Column) -> Column:
    """Whole days since the epoch, in UTC."""
    return _floor_div(F.unix_micros(col(ts)), 86_400_000_000).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def hour_of_epoch_hour(hour_bucket: str | Column) -> Column:
    """Hour of day 0-23 of a bucket made by :func:`epoch_hour`."""
    return F.pmod(col(hour_bucket), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_week_start(ts: str | Column) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    days = epoch_day(ts)
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in whole seconds, truncated toward zero."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return (micros / F.lit(1_000_000)).cast("bigint")


def composite_score(
    flip: str | Column, duration: str | Column, time: str | Column, weights: tuple[float, float, float] = DEFAULT_WEIGHTS
) -> Column:
    """Weighted sum of the three scores, in doubles, flip first."""
    w_flip, w_duration, w_time = (F.lit(float(w)) for w in weights)
    return col(flip) * w_flip + col(duration) * w_duration + col(time) * w_time


def severity_band(score: str | Column, red_above: float = RED_ABOVE, yellow_above: float = YELLOW_ABOVE) -> Column:
    """``red`` strictly above ``red_above``, ``yellow`` strictly above ``yellow_above``, else ``green``."""
    s = col(score)
    return F.when(s > F.lit(red_above), F.lit("red")).when(s > F.lit(yellow_above), F.lit("yellow")).otherwise(F.lit("green"))


def score_text(score: str | Column) -> Column:
    """A score with exactly two decimals, rounding the exact binary value half to even."""
    return F.regexp_replace(F.format_number(col(score), 2), ",", "")


def percent_text(rate: str | Column) -> Column:
    """A rate as a whole percent followed by ``%`` (0.125 gives ``12%``)."""
    return F.concat(F.regexp_replace(F.format_number(col(rate) * F.lit(100.0), 0), ",", ""), F.lit("%"))


def artifact_key(download_url: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of an archive download URL."""
    return F.sha2(col(download_url), 256)


def archive_key_from_path(path: str | Column) -> Column:
    """The last path segment of a landed archive's path, without its ``.zip`` suffix."""
    last = F.element_at(F.split(col(path), "/"), -1)
    return F.regexp_replace(last, r"\.zip$", "")
