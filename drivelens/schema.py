"""Record schema, column groups and display labels of the telemetry table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 positional fields of a telemetry CSV line, in file order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("direction", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("rapid_speedup", T.StringType()),
        T.StructField("rapid_slowdown", T.StringType()),
        T.StructField("neutral_slide", T.StringType()),
        T.StructField("neutral_slide_end", T.StringType()),
        T.StructField("neutral_slide_s", T.IntegerType()),
        T.StructField("overspeed", T.StringType()),
        T.StructField("overspeed_end", T.StringType()),
        T.StructField("overspeed_s", T.IntegerType()),
        T.StructField("fatigue", T.StringType()),
        T.StructField("throttle_stop", T.StringType()),
        T.StructField("oil_leak", T.StringType()),
    ]
)

RECORD_FIELDS: list[str] = RECORD_SCHEMA.fieldNames()

# Fields parsed as 32-bit integers.
INT_FIELDS: list[str] = ["speed", "neutral_slide_s", "overspeed_s"]

# The landed table carries the file each row came from.
SOURCE_FILE = "source_file"
TABLE_FIELDS: list[str] = RECORD_FIELDS + [SOURCE_FILE]
TABLE_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField(SOURCE_FILE, T.StringType())])

# Columns the record grid shows: every field but direction, in table order.
SHOWN_FIELDS: list[str] = [c for c in RECORD_FIELDS if c != "direction"]

# Fields a grid search looks into; speed and time are searched as text.
SEARCH_FIELDS: list[str] = [
    "driver_id",
    "plate",
    "latitude",
    "longitude",
    "speed",
    "site_name",
    "event_time",
]

# Behaviour flags counted in the summary, in summary order.
BEHAVIOR_FLAGS: list[str] = [
    "rapid_speedup",
    "rapid_slowdown",
    "neutral_slide",
    "overspeed",
    "fatigue",
    "throttle_stop",
    "oil_leak",
]

# Flags plus end markers, as audited for their values.
ALL_FLAG_FIELDS: list[str] = [
    "rapid_speedup",
    "rapid_slowdown",
    "neutral_slide",
    "neutral_slide_end",
    "overspeed",
    "overspeed_end",
    "fatigue",
    "throttle_stop",
    "oil_leak",
]

# Duration columns and the end marker that should accompany them.
DURATIONS: dict[str, tuple[str, str]] = {
    "neutral_slide": ("neutral_slide_s", "neutral_slide_end"),
    "overspeed": ("overspeed_s", "overspeed_end"),
}

# Summary columns in output order.
SUMMARY_COLUMNS: list[str] = [
    "avg_speed",
    "rapid_speedup_count",
    "rapid_slowdown_count",
    "neutral_slide_count",
    "neutral_slide_total_s",
    "overspeed_count",
    "overspeed_total_s",
    "fatigue_count",
    "throttle_stop_count",
    "oil_leak_count",
]

# Display labels of the driver summary report, in report order, paired with
# the summary column each one shows. The labels are fixed text.
SUMMARY_LABELS: list[tuple[str, str]] = [
    ("Driver ID", "driver_id"),
    ("AVG Speed", "avg_speed"),
    ("Rapidly Speedup", "rapid_speedup_count"),
    ("Rapidly Slowdown", "rapid_slowdown_count"),
    ("Neutral Slide", "neutral_slide_count"),
    ("Total Neutral Slide", "neutral_slide_total_s"),
    ("Overspeed", "overspeed_count"),
    ("Total Overspeed", "overspeed_total_s"),
    ("Fatigue Driving", "fatigue_count"),
    ("Throttle Stop", "throttle_stop_count"),
    ("Oil Leak", "oil_leak_count"),
]


def label_column_name(label: str) -> str:
    """Column name for a display label: lower-cased, spaces as underscores."""
    return label.lower().replace(" ", "_")
