"""Parse and validate label files, which vary in column order and data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from fridayrank.functions.csv_text import split_fields, split_lines, unquote
from fridayrank.operators.labels import LABEL_KEY
from fridayrank.settings import SPLITS
from fridayrank.storage.scratch import materialize

STATUS_OK = "ok"
LABEL_TYPES = {
    "ticker": "string",
    "friday_date": "int",
    "data_type": "string",
    "target": "double",
}

_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_UNIT_INTERVAL_PATTERN = r"\A(?:0++(?:\.[0-9]++)?|0*+1(?:\.0++)?)\z"


def parse_label_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty record, with its ``raw_text``, ``status`` and, if valid, label.

    The status is the first match among ``bad_header``, ``bad_shape``, ``bad_ticker``,
    ``bad_date``, ``bad_split``, ``bad_target`` and ``ok``. Malformed content never raises.
    """
    records = _split_records(files).withColumn("fields", split_fields(col("raw_text")))
    extracted_df = records.withColumns(
        {
            name: trim(unquote(get("fields", col("layout")[name])))
            for name in LABEL_TYPES
        }
    )
    is_valid = col("status") == STATUS_OK
    parsed_df = extracted_df.withColumn("status", _classify_record()).select(
        "file_id",
        "received_at",
        "line_no",
        "raw_text",
        "status",
        *[
            when(is_valid, col(name).try_cast(dtype)).alias(name)
            for name, dtype in LABEL_TYPES.items()
        ],
    )
    # Block predicate pushdown: a status filter would move all parsing back into the file's single task.
    return materialize(parsed_df)


def get_latest_labels(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid label per ticker and date, by received time, file ID, then line number."""
    sortable_record = struct("received_at", "file_id", "line_no", "data_type", "target")
    valid_df = parsed_df.where(col("status") == STATUS_OK)
    latest_df = valid_df.groupBy(*LABEL_KEY).agg(F.max(sortable_record).alias("line"))
    return latest_df.select(*LABEL_KEY, "line.data_type", "line.target")


def _split_records(files: DataFrame) -> DataFrame:
    """Explode files into their non-empty data lines, each with its file's header ``layout``."""
    lines_df = files.withColumn("lines", split_lines(col("csv_text")))
    with_header_df = lines_df.withColumn(
        "header", transform(split_fields(get("lines", 0)), unquote)
    )
    exploded_df = with_header_df.withColumn(
        "layout", _parse_header_layout(col("header"))
    ).select(
        "file_id",
        "received_at",
        "layout",
        posexplode("lines").alias("line_no", "raw_text"),
    )
    records = exploded_df.where((col("line_no") > 0) & (col("raw_text") != ""))
    # One file may hold most of the lines; repartition to avoid skew in the expensive parsing step.
    return records.withColumn("line_no", col("line_no") + 1).repartition(
        "file_id", "line_no"
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the header's ``width`` and label column indexes, or null unless each occurs exactly once."""
    required_cols = lit(sorted(LABEL_TYPES))
    found_cols = sort_array(
        F.filter(header, lambda name: array_contains(required_cols, name))
    )
    indexes = [
        (array_position(header, name) - 1).cast("int").alias(name)
        for name in LABEL_TYPES
    ]
    return when(
        found_cols == required_cols, struct(size(header).alias("width"), *indexes)
    )


def _classify_record() -> Column:
    fields = col("fields")
    raw_date = col("friday_date")
    parsed_date = regexp_replace(raw_date, _DATE_PATTERN, "$1-$2-$3").try_cast("date")
    return (
        when(col("layout").isNull(), "bad_header")
        .when(fields.isNull() | (size(fields) != col("layout.width")), "bad_shape")
        .when(col("ticker") == "", "bad_ticker")
        .when(~raw_date.rlike(_DATE_PATTERN) | parsed_date.isNull(), "bad_date")
        .when(~col("data_type").isin(*SPLITS), "bad_split")
        .when(~col("target").rlike(_UNIT_INTERVAL_PATTERN), "bad_target")
        .otherwise(STATUS_OK)
    )
