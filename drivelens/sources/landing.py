"""Landed telemetry CSV: raw lines, typed records and quarantine.

Landed files are headerless, comma-separated and carry the 19 record
fields by position. They are handled as a table of lines
``(file_name, line_no, line)``, which is what a landing zone delivers and
what :func:`read_landing_folder` produces from a folder of files. All
parsing is done with built-in expressions in :mod:`drivelens.functions.csv_fields`.
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelens.functions.csv_fields import WRONG_COUNT, bad_int, bad_time, raw_fields, typed_fields
from drivelens.schema import RECORD_FIELDS, SOURCE_FILE

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _folder_root(folder: str) -> str:
    """Path part of a folder location, ending in a slash."""
    if re.match(_SCHEME, folder) is None:
        folder = os.path.abspath(folder)
    return re.sub(_SCHEME, "", folder).rstrip("/") + "/"


def relative_name(file_path: Column, folder: str) -> Column:
    """A file's path relative to ``folder`` (e.g. ``feed00/2025-03-01.csv``)."""
    path = F.url_decode(F.replace(F.regexp_replace(file_path, _SCHEME, ""), F.lit("+"), F.lit("%2B")))
    root = _folder_root(folder)
    return F.when(F.startswith(path, F.lit(root)), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def read_text(source, folder: str) -> DataFrame:
    """The lines of all files below a folder, from a batch or stream reader.

    Only a line feed ends a line, with or without a carriage return before
    it; a carriage return inside a line is data.
    """
    lines = source.option("recursiveFileLookup", "true").option("lineSep", "\n").format("text").load(folder)
    return lines.select(F.regexp_replace("value", "\r$", "").alias("line"), "_metadata")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder`` as ``(file_name, line_no, line)``.

    Identical lines and files are all kept; empty lines are skipped but
    still counted in ``line_no``. A missing folder raises; an empty one
    gives no rows.

    Line numbers are exact without funnelling a file through one task: the
    text source reads each file block in order, so a row's position in its
    block follows from its position in the scan; per-block line counts (one
    small row per block) then give each block's offset within its file.
    """
    raw = (
        read_text(spark.read, folder)
        .select(
            "line",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("block_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)))
    return (
        raw.join(blocks, ["file_path", "block_start"])
        .where(F.col("line") != "")
        .select(
            relative_name(F.col("file_path"), folder).alias("file_name"),
            (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
            "line",
        )
    )


def split_lines(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """``keep`` columns plus the raw fields of each line.

    The fields come out of a generator (one row per line) rather than a
    projection, so the optimizer cannot substitute the parser into filters
    and typed columns and split the line again for every field they touch.
    """
    return lines.select(*keep, F.inline(F.array(raw_fields(F.col(line_col)))))


def non_empty(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that hold any text; empty lines carry no record."""
    return lines.where(F.col(line_col) != "")


def parse_lines(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Typed record fields of each non-empty line, with the ``keep`` columns first.

    Short lines get NULL in their missing fields, extra fields are dropped,
    and cells that do not parse are NULL: no line is lost.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    return split_lines(non_empty(lines, line_col), keep, line_col).select(*keep, *typed_fields())


def records_from_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """The record table rows of landed lines: 19 fields plus ``source_file``."""
    parsed = parse_lines(lines.select(file_col, line_col), keep=[file_col], line_col=line_col)
    return parsed.select(*RECORD_FIELDS, F.col(file_col).alias(SOURCE_FILE))


def read_records_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of daily CSV files straight into record rows.

    ``source_file`` is each file's path relative to ``folder``.
    """
    lines = (
        read_text(spark.read, folder)
        .select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"), "line")
    )
    return records_from_lines(lines)


# Problems a landed line can have, in the order they are reported.
LINE_PROBLEMS = ["empty", "field_count", "bad_speed", "bad_duration", "bad_time"]


def line_problems(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per (line, problem) for every problem a landed line has.

    An empty line only gets ``empty``. Otherwise a line is checked for its
    field count (19 expected), an unparseable speed, an unparseable
    duration (either of the two) and an unparseable time; missing fields
    are not problems of their own beyond the field count.
    """
    keep = [c for c in lines.columns if c != line_col]
    empty = F.col(line_col) == ""
    checks = F.array(
        F.when(empty, F.lit("empty")),
        *[F.when(~empty & failed, F.lit(problem)) for problem, failed in _field_problems().items()],
    )
    return (
        split_lines(lines, [*keep, line_col], line_col)
        .select(*keep, F.explode(F.filter(checks, lambda p: p.isNotNull())).alias("problem"))
    )


def _field_problems() -> dict[str, Column]:
    """What can be wrong with the fields of a line that is not empty."""
    return {
        "field_count": F.col(WRONG_COUNT).isNotNull(),
        "bad_speed": bad_int("speed"),
        "bad_duration": bad_int("neutral_slide_s") | bad_int("overspeed_s"),
        "bad_time": bad_time("event_time"),
    }


def _is_malformed() -> Column:
    """True for a split line that is not a clean 19-field record."""
    return reduce(Column.__or__, _field_problems().values())


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-empty lines that have any problem, parsed permissively.

    One pass: each line is split once, judged and typed from the same
    fields, so no malformed line is dropped and no join is needed.
    """
    keep = [c for c in lines.columns if c != line_col]
    return split_lines(non_empty(lines, line_col), keep, line_col).where(_is_malformed()).select(*keep, *typed_fields())


def clean_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The record rows of lines without any problem, with the other columns of ``lines`` first."""
    keep = [c for c in lines.columns if c != line_col]
    return split_lines(non_empty(lines, line_col), keep, line_col).where(~_is_malformed()).select(*keep, *typed_fields())
