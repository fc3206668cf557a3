"""Text handling of stored blobs: lines, whitespace, email lines and ``key: value`` metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() whitespace: Unicode White_Space plus the separators \x1c-\x1f.
_WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+\z"

# Access-list line rule of the service (applied to the stripped line, full match).
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"
_EMAIL_FULL = EMAIL_PATTERN[:-1] + r"\z"

# Metadata keys that make a file the study's metadata file.
IDENTIFIER_KEY = "cancer_study_identifier"
CANCER_TYPE_KEY = "type_of_cancer"

# Case-insensitive path fragment of metadata files.
META_FRAGMENT = "meta"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(content) -> Column:
    """Bytes as UTF-8 text, without failing on malformed input."""
    return _col(content).cast("string")


def text_lines(content) -> Column:
    """Array of lines: split on every CR and every LF, empty pieces dropped, blanks kept."""
    return F.filter(F.split(as_text(content), "[\\r\\n]"), lambda x: x != "")


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace, with Python's notion of whitespace."""
    return F.regexp_replace(_col(c), _STRIP, "")


def is_email(stripped) -> Column:
    """Full match of the service's email rule on an already stripped line."""
    return _col(stripped).rlike(_EMAIL_FULL)


def is_meta_path(path) -> Column:
    return F.lower(_col(path)).contains(META_FRAGMENT)


def meta_key(line) -> Column:
    """Untrimmed text before the first colon; the whole line when it has none."""
    return F.get(F.split(_col(line), ":"), 0)


def meta_value(line) -> Column:
    """Untrimmed text between the first and second colon; NULL without a colon."""
    return F.get(F.split(_col(line), ":"), 1)
