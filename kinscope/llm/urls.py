"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if ``://`` is missing."""
    return lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if ``://`` is missing."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)
