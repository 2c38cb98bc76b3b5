"""The record grid's text search as a Column predicate.

A row matches a term when the lower-cased term is a substring of the
lower-cased text of any searched field. Speed is searched as its decimal
text and event time as ``yyyy-MM-dd HH:mm:ss`` plus any non-zero fraction,
so ``12`` finds speed 125 and ``03-02`` finds 2 March. The term is always
a literal value, never spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivelens.functions.time import utc_text
from drivelens.schema import SEARCH_FIELDS


def searchable_text(field: str) -> Column:
    """Lower-cased text of one searched field; times as UTC text."""
    if field == "event_time":
        return utc_text(F.col(field))
    return F.lower(F.col(field).cast("string"))


def like_pattern(term: str) -> Column:
    """LIKE pattern for a wildcard search: the lower-cased term between
    ``%`` signs, with backslashes escaped so they stay literal while ``%``
    and ``_`` act as wildcards. Lower-casing happens in Spark, as it does
    for the searched fields."""
    return F.lower(F.lit("%" + term.replace("\\", "\\\\") + "%"))


def search_predicate(term: str | None, wildcards: bool = False, fields: list[str] | None = None) -> Column:
    """Boolean column: does the row match ``term``?

    An empty or NULL term matches every row. NULL fields never match, and
    the result is never NULL, so it is safe inside ``count_if``.
    """
    if term is None or term == "":
        return F.lit(True)
    fields = fields or SEARCH_FIELDS
    if wildcards:
        pattern = like_pattern(term)
        tests = [F.like(searchable_text(f), pattern) for f in fields]
    else:
        needle = F.lower(F.lit(term))
        tests = [F.contains(searchable_text(f), needle) for f in fields]
    any_match = tests[0]
    for t in tests[1:]:
        any_match = any_match | F.coalesce(t, F.lit(False))
    return F.coalesce(any_match, F.lit(False))
