"""Read incident CSV files: Latin-1, comma-separated, with a header line followed by one record per line.

Spark's CSV reader applies one column order to all files and cannot number records, but column order varies between
these files. They are therefore read as text, which still splits large files across tasks, and parsed against their
own header with built-in expressions. The first scan collects only the header and the line count of each split. The
second parses the records, and nothing is persisted in between.

Spark's line reader copies and searches the whole Hadoop configuration for each file, which takes longer than parsing a
small file. Small files are therefore read whole, and split into lines only after the join with their header metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hexbeat.functions.dates import parse_date
from hexbeat.functions.text import parse_integer, parse_number
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import with_fixed_partitions
from hexbeat.sources.landing import scan_binary_files, filter_by_extension
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS

ENCODING = "ISO-8859-1"
# Maps each internal column name to its header in the source CSV.
HEADERS = {
    "category": "CATEGORIE",
    "event_date": "DATE",
    "shift": "QUART",
    "precinct": "PDQ",
    "lon": "LONG",
    "lat": "LAT",
}
# Files up to this size, capped at the session's maximum split size, are read as a single row.
WHOLE_FILE_BYTES = 2**21

_EMPTY_LINES = ("", "\r")
# A field is either quoted, with inner quotes doubled, or contains no quotes. Backslash is not an escape character.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the raw lines of the CSV files under ``path`` using ``spark.read`` or ``spark.readStream``."""
    return reader.schema("value string").text(
        path, lineSep="\n", pathGlobFilter="*.csv"
    )


def add_split_keys(
    lines_df: DataFrame, file_key: Column, files_df: DataFrame | None = None
) -> DataFrame:
    """Add the ``file`` key and the ``split`` start offset to the output of ``read_text_lines``.

    If ``files_df``, a ``scan_binary_files`` scan of the same files, is given, each small file becomes a single row
    whose ``value`` holds all its lines.
    """
    key_cols = file_key.alias("file"), F.col("_metadata.file_block_start").alias(
        "split"
    )
    if files_df is None:
        keyed_df = lines_df.select(*key_cols, "value")
    else:
        max_split_bytes = (
            lines_df.sparkSession._jsparkSession.sessionState()
            .conf()
            .filesMaxPartitionBytes()
        )
        is_small = F.col("_metadata.file_size") <= min(
            WHOLE_FILE_BYTES, max_split_bytes
        )
        # Strip the byte order mark to match the line reader.
        content = F.expr(
            "string(IF(startswith(content, X'EFBBBF'), substr(content, 4), content)) AS value"
        )
        small_files_df = (
            filter_by_extension(files_df, "csv")
            .filter(is_small)
            .select(*key_cols, content)
        )
        keyed_df = (
            lines_df.filter(~is_small)
            .select(*key_cols, "value")
            .unionByName(small_files_df)
        )
    return keyed_df if keyed_df.isStreaming else with_fixed_partitions(keyed_df)


def compute_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute the record number offset and field positions per ``file`` and ``split`` of ``add_split_keys`` output.

    ``readable`` is true if the file has all required headers, and ``is_first`` if this split contains the header line.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    position_exprs = [
        f"int(array_position(header, '{header}')) AS {name}_at"
        for name, header in HEADERS.items()
    ]
    return (
        _add_row_ids(lines_df)
        .withColumn("line", _first_line())
        .groupBy("file", "split")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(line_id) AS first_id"),
            F.expr("min_by(line, line_id) AS first"),
        )
        .filter("first IS NOT NULL")
        .withColumn("before", F.sum("size").over(file_window) - F.col("size"))
        .withColumn("first", F.first("first").over(file_window))
        .withColumn("header", _fields(_strip_line_ending(_decode_text("first"))))
        .withColumn(
            "header", F.expr(f"transform(header, name -> {_unquote_field_sql('name')})")
        )
        .selectExpr(
            "file",
            "split",
            "before = 0 AS is_first",
            "before - first_id AS shift_by",
            "array_size(header) AS n_fields",
            *position_exprs,
        )
        .selectExpr(
            "*",
            f"(least({', '.join(f'{name}_at' for name in HEADERS)}) > 0) IS TRUE AS readable",
        )
    )


def extract_raw_records(
    lines_df: DataFrame, splits_df: DataFrame, *keep: str
) -> DataFrame:
    """Number the lines of the given splits and extract their fields as strings by header name.

    ``lines_df`` comes from ``add_split_keys`` and ``splits_df`` from ``compute_split_metadata``.
    Empty lines are skipped. The first line has ``record_no`` 0 and is dropped if it is a ``readable`` header.
    ``well_formed`` is true if a line has valid quoting and the same number of fields as its header.
    """
    return (
        lookup_join(_add_row_ids(lines_df), splits_df, ["file", "split"])
        .select("*", F.posexplode(_non_empty_lines()).alias("line_no", "line"))
        .withColumn(
            "record_no", F.col("line_id") + F.col("shift_by") + F.col("line_no")
        )
        .filter("record_no > 0 OR NOT readable")
        .withColumn("raw", _strip_line_ending(F.col("line")))
        .withColumn("fields", _fields(F.col("raw")))
        .selectExpr(
            *keep,
            "record_no",
            "raw",
            "readable",
            "(array_size(fields) = n_fields) IS TRUE AS well_formed",
            *[f"get(fields, {name}_at - 1) AS {name}" for name in HEADERS],
        )
        .withColumns({name: F.expr(_unquote_field_sql(name)) for name in HEADERS})
    )


def parse_records(lines_df: DataFrame, splits_df: DataFrame, *keep: str) -> DataFrame:
    """Parse each record into the ``keep`` columns, ``record_no``, ``status``, and either typed values or ``raw`` text.

    ``status`` is ``ok``, ``bad_fields`` or ``bad_date``, or ``bad_file`` for every line of an unreadable file.
    A non-numeric precinct or coordinate becomes null without rejecting the record.
    """
    records_df = extract_raw_records(lines_df, splits_df, *keep).withColumn(
        "day", parse_date(F.col("event_date"), strict=False)
    )
    status_sql = """
        CASE
            WHEN NOT readable THEN 'bad_file'
            WHEN NOT well_formed THEN 'bad_fields'
            WHEN event_date IS NOT NULL AND day IS NULL THEN 'bad_date'
            ELSE 'ok'
        END
    """
    typed_cols = {
        "category": F.col("category"),
        "event_date": F.col("day"),
        "shift": F.col("shift"),
        "precinct": parse_integer(F.col("precinct")),
        "lon": parse_number(F.col("lon")),
        "lat": parse_number(F.col("lat")),
    }
    is_valid = F.col("status") == "ok"
    # The explode blocks predicate pushdown on status, which would duplicate all the parsing expressions.
    return records_df.withColumn(
        "status", F.explode(F.array(F.expr(status_sql)))
    ).select(
        *keep,
        "record_no",
        "status",
        F.when(~is_valid, F.col("raw")).alias("raw"),
        *[F.when(is_valid, value).alias(name) for name, value in typed_cols.items()],
    )


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid records of a CSV file or directory as incidents. ``seq`` holds the file and record number."""
    lines_df = add_split_keys(
        read_text_lines(spark.read, path),
        F.col("_metadata.file_path"),
        scan_binary_files(spark, path, "csv"),
    )
    records_df = parse_records(lines_df, compute_split_metadata(lines_df), "file")
    return records_df.filter("status = 'ok'").select(
        F.struct("file", "record_no").alias("seq"), *INCIDENT_VALUE_COLUMNS
    )


def _add_row_ids(lines_df: DataFrame) -> DataFrame:
    """Drop empty rows and add a ``line_id`` that is consecutive within a split and stable across scans."""
    return lines_df.filter(~F.col("value").isin(*_EMPTY_LINES)).withColumn(
        "line_id", F.monotonically_increasing_id()
    )


def _first_line() -> Column:
    """Return the first non-empty line of ``value`` without decoding it, or null if there is none."""
    first_line = F.substring_index("value", "\n", 1)
    return F.when(~first_line.isin(*_EMPTY_LINES), first_line).otherwise(
        F.encode(F.get(_non_empty_lines(), 0), ENCODING).cast("string")
    )


def _non_empty_lines() -> Column:
    """Return the decoded, non-empty lines of ``value`` as an array."""
    # The lambda keeps the loop over the lines out of the generated parsing code, which it would slow down.
    lines = F.filter(
        F.split(_decode_text("value"), "\n"), lambda line: ~line.isin(*_EMPTY_LINES)
    )
    return F.when(F.col("value").contains("\n"), lines).otherwise(
        F.array(_decode_text("value"))
    )


def _decode_text(col_name: str) -> Column:
    return F.decode(F.col(col_name).cast("binary"), ENCODING)


def _strip_line_ending(line: Column) -> Column:
    stripped = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )


def _unquote_field_sql(field: str) -> str:
    """Build a SQL expression that unquotes a field, or returns null if it is empty."""
    unquoted_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted_sql} ELSE {field} END"""
