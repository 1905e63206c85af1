"""Read and write CSV files with a header so that string values round-trip exactly."""

import csv
import io
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
)
from pyspark.sql.types import StringType, StructField, StructType

from fridayrank.operators.ranking import with_position
from fridayrank.storage.files import Files, TemporaryFolder
from fridayrank.storage.versions import VersionStore

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs, an empty field reads as null and "" as an empty string.
# Column pruning is off because Spark only validates the field count when it parses every field.
_READ_OPTIONS = {
    **_DIALECT,
    "header": True,
    "enforceSchema": False,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
    "columnPruning": False,
}
# Boolean session config that declares whether quoted values may span lines.
MULTI_LINE_CONF_KEY = "spark.fridayrank.csv.multiLine"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    *,
    record_no: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read the schema's columns by exact header name from a file, a folder or a list of paths.

    Empty numbers and dates are read as null, quoted or not. The read fails if a record's field
    count differs from the header's. If ``record_no`` is given, a leading column of that name holds
    the 1-based record number.

    Files with multiline quoted values are not splittable. Unless ``multi_line`` or
    ``MULTI_LINE_CONF_KEY`` specifies whether such values occur, an extra scan detects them.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if multi_line is None:
        multi_line = _has_multiline_records(spark, path)
    records = spark.read.options(**_READ_OPTIONS, multiLine=multi_line).csv(path)

    header = {
        name.removeprefix("\N{BYTE ORDER MARK}"): name for name in records.columns
    }
    if missing := [name for name in struct.names if name not in header]:
        raise ValueError(f"The header of {path} lacks {missing}; it has {list(header)}")
    columns = [_cast_field(col(f"`{header[field.name]}`"), field) for field in struct]
    if record_no is None:
        return records.select(*columns)
    sort_keys = {
        "_file": col("_metadata.file_name"),
        "_split": col("_metadata.file_block_start"),
        "_record": monotonically_increasing_id(),
    }
    keyed_df = records.select(
        *columns, *[value.alias(name) for name, value in sort_keys.items()]
    )
    numbered_df = with_position(keyed_df, list(sort_keys))
    return numbered_df.select(col("position").alias(record_no), *struct.names)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a new version of a multi-file CSV export under ``path``, and return its folder."""
    with VersionStore(df.sparkSession, path).new() as folder:
        df.write.options(**_DIALECT, header=True).csv(folder)
    return folder


def read_latest_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete version that ``write_csv`` wrote under ``path``."""
    return read_csv(spark, VersionStore(spark, path).latest(), schema)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a single CSV file, preserving row order and overwriting any file at ``path``.

    Each task writes its own part file. The parts are concatenated in a staging folder and the
    result is renamed, so ``path`` never holds a partially written file.
    """
    with TemporaryFolder(df.sparkSession, dirname(path) or ".", "_staging") as staging:
        write_part_files(df, f"{staging}/pieces")
        merge_part_files(df.sparkSession, f"{staging}/pieces", df.columns, path)


def write_part_files(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write headerless CSV part files in parallel."""
    df.write.options(**_DIALECT).partitionBy(*partition_by).csv(folder)


def merge_part_files(
    spark: SparkSession, folder: str, header: Sequence[str], path: str
) -> None:
    """Concatenate a header and the part files in ``folder``, and rename the result to ``path``."""
    files = Files(spark, path)
    part_files = sorted(files.names(folder), key=lambda name: int(name.split("-")[1]))
    files.write_text(f"{folder}/header", _format_header(header))
    files.concatenate(
        [f"{folder}/{name}" for name in ("header", *part_files)], f"{folder}/whole"
    )
    files.publish(f"{folder}/whole", path)


def _has_multiline_records(spark: SparkSession, path: str | list[str]) -> bool:
    if conf_value := spark.conf.get(MULTI_LINE_CONF_KEY, None):
        return conf_value.lower() == "true"
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    return not spark.read.text(path).where(has_unbalanced_quotes).isEmpty()


def _cast_field(text: Column, field: StructField) -> Column:
    value = text if field.dataType == StringType() else nullif(text, lit(""))
    return value.cast(field.dataType).alias(field.name)


def _format_header(names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(names)
    return buffer.getvalue()
