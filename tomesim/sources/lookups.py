"""The console's lookup log ``title_lookups``.

Each lookup is logged once or, rarely, twice as an exact copy; a lookup is
counted once by ``lookup_id``.  ``typed`` is the raw word the user typed and
names a book only if it equals a key exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_lookups(log: DataFrame) -> DataFrame:
    """One row per ``lookup_id`` (logged copies are identical, so any copy will do)."""
    return log.dropDuplicates(["lookup_id"])
