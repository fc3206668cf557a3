"""Splitting ``/<org>/<study>/<path>`` remote paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Basename of a study's access list; matched exactly, at any depth.
ACCESS_FILE = "access.txt"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(remote_path) -> Column:
    return F.split(_col(remote_path), "/", 4)


def org_of(remote_path) -> Column:
    """Segment 2 of the path (segment 1 is the empty text before the leading slash)."""
    return F.get(_parts(remote_path), 1)


def study_of(remote_path) -> Column:
    """Segment 3 of the path."""
    return F.get(_parts(remote_path), 2)


def rest_of(remote_path) -> Column:
    """Everything after segment 3, the remaining segments joined by '/'."""
    return F.get(_parts(remote_path), 3)


def nonempty(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "")


def has_study_path(remote_path) -> Column:
    """True when the path has a non-empty org, study and relative path."""
    return nonempty(org_of(remote_path)) & nonempty(study_of(remote_path)) & nonempty(rest_of(remote_path))


def basename(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def is_access_file(path) -> Column:
    """True when the last segment of the path is exactly ``access.txt``."""
    return basename(path) == F.lit(ACCESS_FILE)
