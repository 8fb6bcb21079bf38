"""Deterministic hash keys for warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "~"


def _part(col: Column) -> Column:
    text = col.cast("string")
    # Length-prefixing keeps ("a|b", "c") apart from ("a", "b|c"); NULL gets its own mark.
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit(NULL_PART))


def hash_key(*cols: Column | str) -> Column:
    """SHA-256 hex key derived only from the given business-key columns."""
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.concat_ws("|", *[_part(c) for c in columns]), 256)
