"""Column expressions over page addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.text import ascii_lower, trim_space


def _rest():
    """A length that reaches past the end of any string."""
    return F.lit(1 << 30)


def url_host(url: Column) -> Column:
    """Host of an address: after trimming, the text after the first '://' up to
    the next '/', '?' or the end, with ASCII letters lower-cased.  Null when the
    address has no '://'."""
    u = trim_space(url)
    pos = F.instr(u, "://")
    after = F.substring(u, pos + 3, _rest())
    host = F.regexp_extract(after, r"^([^/?]*)", 1)
    return F.when(pos > 0, ascii_lower(host))


def url_key(url: Column) -> Column:
    """Address key for finding aliases of one page.

    Trims the address, lower-cases the ASCII letters of the scheme and of the
    host (from '://' to the next '/', '?' or end), then drops one final '/'
    unless it is the first '/' after the host.  Path and query keep their
    characters; an address without '://' is only trimmed.
    """
    u = trim_space(url)
    pos = F.instr(u, "://")
    scheme = F.substring(u, F.lit(1), pos - 1)
    after = F.substring(u, pos + 3, _rest())
    host = F.regexp_extract(after, r"^([^/?]*)", 1)
    path = F.substring(after, F.length(host) + 1, _rest())
    path = F.when(path.endswith("/") & (F.instr(path, "/") < F.length(path)),
                  F.substring(path, F.lit(1), F.length(path) - 1)).otherwise(path)
    keyed = F.concat(ascii_lower(scheme), F.lit("://"), ascii_lower(host), path)
    return F.when(pos == 0, u).otherwise(keyed)
