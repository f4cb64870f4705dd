"""Geographic codes and deterministic hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    substring,
    when,
)

from panelcast.functions.expressions import ColumnOrName, column


def pad_code(c: ColumnOrName, width: int = 2) -> Column:
    """Left-pad a code with zeros to ``width``. Unlike plain ``lpad``, this never truncates longer codes."""
    code = column(c).cast("string")
    return when(length(code) < width, lpad(code, width, "0")).otherwise(code)


def parent_code(c: ColumnOrName, width: int = 5, prefix: int = 2) -> Column:
    """Return the code of the parent area, e.g. state ``01`` for county ``1001``."""
    return substring(pad_code(c, width), 1, prefix)


def stable_hash_bucket(*keys: ColumnOrName, seed: int, buckets: int = 100) -> Column:
    """Assign a bucket from the first 32 bits of the MD5 of ``seed|key|...``, so any engine can reproduce it."""
    digest = md5(concat_ws("|", lit(str(seed)), *map(column, keys)))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")
