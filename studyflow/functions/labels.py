"""Dashboard labels, result classes and readable times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Authority prefix of the portal application.
AUTHORITY_PREFIX = "portal"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(code) -> Column:
    """Codes 0 (success) and 3 (warning) count as success; NULL does not."""
    return F.coalesce(_col(code).isin(0, 3), F.lit(False))


def status_label(code) -> Column:
    c = _col(code)
    return F.when(c == 0, "SUCCESS").when(c == 3, "WARNING").otherwise("ERROR")


def utc_datetime(epoch_seconds) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(epoch_seconds), epoch)


def format_epoch(epoch_seconds) -> Column:
    """'5 Jan 2019 3:4:5' in UTC; NULL stays NULL."""
    at = utc_datetime(epoch_seconds)
    # Parts of a zone-free timestamp: formatting the whole would pass through the session zone.
    return F.concat(F.date_format(F.to_date(at), "d MMM yyyy"), F.lit(" "), F.hour(at), F.lit(":"), F.minute(at),
                    F.lit(":"), F.second(at))


def utc_month(epoch_seconds) -> Column:
    """First day of the UTC calendar month of an epoch-seconds instant."""
    return F.trunc(F.to_date(utc_datetime(epoch_seconds)), "month")


def study_health(current_loaded, previous_loaded) -> Column:
    cur, prev = _col(current_loaded), _col(previous_loaded)
    return (F.when(F.coalesce(cur, F.lit(False)) | F.coalesce(prev, F.lit(False)), "positive")
            .when(cur.isNull() & prev.isNull(), "neutral")
            .otherwise("negative"))


def authority_name(identifier, prefix: str = AUTHORITY_PREFIX) -> Column:
    """``<prefix>:<IDENTIFIER>``, the identifier upper-cased by Unicode rules."""
    return F.concat(F.lit(prefix + ":"), F.upper(_col(identifier)))
