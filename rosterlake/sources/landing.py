"""Landing zone readers and writers: JSON for feeds and CSV for manually maintained sheets.

A feed directory may contain bulk JSON Lines files, or one saved response per league and week under
`league_id=<id>/week=<n>/`, in which case those two columns come from the partition path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
    timestamp_micros,
    to_json,
    translate,
)
from pyspark.sql.types import StructType

from rosterlake.functions.documents import merge_json_objects, extract_json_records
from rosterlake.functions.text import MISSING_CELL, blank_cells_to_null
from rosterlake.sources.schemas import SCHEMAS

# Spark defaults to millisecond precision, which could give distinct fetches the same timestamp.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# By default a stream skips files a week older than its latest, e.g. copies with preserved mtimes.
_MAX_FILE_AGE = "36500d"

# Gzip files are not splittable, so limit the number of records per file.
_WRITE_OPTIONS_BY_FORMAT = {
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": 250_000,
    },
    "parquet": {"compression": "zstd"},
}

# Match spreadsheet CSV exports: doubled quotes, multiline cells and significant whitespace.
_SHEET_CSV_OPTIONS = {
    "header": True,
    "nullValue": MISSING_CELL,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_feed(
    spark: SparkSession, path: str, feed: str, multiline: bool = False
) -> DataFrame:
    """Read a feed's JSON files. Set `multiline` if each file is one pretty-printed document.

    A malformed file fails the read instead of producing rows of nulls.
    """
    df = spark.read.json(path, SCHEMAS[feed], mode="FAILFAST", multiLine=multiline)
    return _conform_to_schema(df, feed)


def read_payloads(
    spark: SparkSession, path: str, feed: str, multiline: bool = False
) -> DataFrame:
    """Read like `read_feed`, keeping the raw JSON, including undeclared fields, in `payload`."""
    raw_df = spark.read.text(path, wholetext=multiline, recursiveFileLookup=True)
    records = explode(extract_json_records(col("value"))).alias("payload")
    parsed_record = from_json("payload", SCHEMAS[feed], {"mode": "FAILFAST"})
    parsed_df = (
        raw_df.filter(col("value").rlike(r"\S"))
        .select("_metadata", records)
        .select("*", inline(array(parsed_record)))
    )
    partition_cols = {
        name: coalesce(_extract_partition_value(name).cast(dtype), name)
        for name, dtype in parsed_df.dtypes
        if name in ("league_id", "week")
    }
    return _conform_to_schema(parsed_df.withColumns(partition_cols), feed, "payload")


def stream_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a feed directory as a streaming file source."""
    reader = spark.readStream.format(file_format).schema(SCHEMAS[feed])
    reader = reader.options(mode="FAILFAST", maxFileAge=_MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _conform_to_schema(reader.load(path), feed)


def write_feed(
    rows: DataFrame, path: str, file_format: str = "json", compressed: bool = False
) -> None:
    """Append rows to a feed directory in a format that round-trips losslessly.

    Use `compressed` for bulk loads. A directory may mix compressed and uncompressed files.
    """
    writer = (
        rows.write.options(**_WRITE_OPTIONS_BY_FORMAT[file_format])
        if compressed
        else rows.write
    )
    writer.save(
        path,
        file_format,
        mode="append",
        timestampFormat=_TIMESTAMP_FORMAT,
        timeZone="UTC",
    )


def write_payloads(rows: DataFrame, path: str) -> None:
    """Append rows like `write_feed`, merging the other columns into each JSON `payload`."""
    columns = struct(*rows.drop("payload").columns)
    columns_json = to_json(
        columns, {"timestampFormat": _TIMESTAMP_FORMAT, "timeZone": "UTC"}
    )
    payload_line = translate("payload", "\r\n", "  ")
    rows.select(merge_json_objects(payload_line, columns_json)).write.mode(
        "append"
    ).text(path)


def read_catalog_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read player catalog snapshots, where each file is one JSON object keyed by player ID.

    The result has the `player_docs` schema. `fetched_at` comes from the partition directory
    `fetched_micros=<epoch microseconds>/`, falling back to the file modification time.
    """
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    partition_ts = timestamp_micros(
        _extract_partition_value("fetched_micros").cast("long")
    )
    fetched_at = coalesce(partition_ts, "_metadata.file_modification_time")
    return explode_catalog_entries(
        raw_df.select("value", fetched_at).toDF("body", "fetched_at")
    )


def explode_catalog_entries(snapshots: DataFrame) -> DataFrame:
    """Explode catalog snapshots (`body`, `fetched_at`) into `player_docs` rows."""
    entries = from_json("body", "map<string, string>", {"mode": "FAILFAST"})
    return snapshots.select(
        "fetched_at", explode(entries).alias("player_key", "doc")
    ).select("player_key", "fetched_at", "doc")


def read_sheet(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Read a prize sheet, converting empty and `NA` cells to null and preserving all other text.

    The header must match the schema's column names and order, so reordered sheets are rejected.
    """
    reader = spark.read.options(
        **_SHEET_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return blank_cells_to_null(reader.csv(path, SCHEMAS[sheet]))


def write_sheet(rows: DataFrame, path: str) -> None:
    """Write rows to a new directory as CSV with a header, using `NA` for null."""
    rows.write.options(**_SHEET_CSV_OPTIONS).csv(path)


def _extract_partition_value(name: str) -> Column:
    """Extract the `<name>=<value>/` partition value from a row's file path, or null if absent."""
    return nullif(
        regexp_extract("_metadata.file_path", f"/{name}=([^/]+)/", 1), lit("")
    )


def _conform_to_schema(rows: DataFrame, feed: str, *extra_cols: str) -> DataFrame:
    """Select columns in schema order, filling null `fetched_at` with the file modification time."""
    if "fetched_at" in rows.columns:
        modified_at = col("_metadata.file_modification_time")
        rows = rows.withColumn("fetched_at", coalesce("fetched_at", modified_at))
    return rows.select(*StructType.fromDDL(SCHEMAS[feed]).names, *extra_cols)
