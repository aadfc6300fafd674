"""List and name files in landing directories. File names carry metadata, percent-encoded where necessary.

A value that cannot start a file name, because it is empty, too long or would make the file hidden, is replaced by an
alias starting with ``@``. The sidecar file ``<alias>.name`` holds the original value in UTF-8 and must arrive first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIDECAR_EXTENSION = "name"
MAX_STEM_LENGTH = 150


def scan_binary_files(
    spark: SparkSession, landing_dir: str, *extensions: str
) -> DataFrame:
    """Return a ``binaryFile`` scan with one row per non-empty file that has one of the given extensions."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.read.load(
        landing_dir,
        "binaryFile",
        schema,
        pathGlobFilter=f"*.{{{','.join(extensions)}}}",
    )


def filter_by_extension(scan_df: DataFrame, extension: str) -> DataFrame:
    """Filter a scan to files with the given extension. Other files are not opened."""
    return scan_df.filter(F.col("_metadata.file_name").endswith(f".{extension}"))


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` and ``file_name`` (as in ``_metadata``) of each input file of a scan.

    This is the only way to detect empty files, since they produce no rows in a scan. The listing stays in the JVM.
    """
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).selectExpr(
        "value AS uri", "substring_index(value, '/', -1) AS file_name"
    )


def encode_file_stem(text: Column) -> Column:
    """Percent-encode a string for use in a file name, falling back to a hash alias if the result is not a valid stem."""
    encoded = F.replace(
        F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )
    is_valid_stem = encoded.rlike("^[^._]") & (F.length(encoded) <= MAX_STEM_LENGTH)
    return F.when(is_valid_stem, encoded).otherwise(
        F.concat(F.lit("@"), F.sha2(text, 256))
    )


def resolve_file_names(scan_df: DataFrame, stem: Column, output_col: str) -> DataFrame:
    """List the input files other than sidecars, resolving ``stem``, a part of ``file_name``, to its original value.

    The value is added as ``output_col``. ``scan_df`` must come from ``scan_binary_files`` with ``SIDECAR_EXTENSION``
    among the extensions, so that a single directory listing finds both the files and their sidecars.
    """
    listing_df = list_input_files(scan_df)
    is_sidecar = F.col("file_name").endswith(f".{SIDECAR_EXTENSION}")
    sidecars_df = listing_df.filter(is_sidecar)
    decoded_df = (
        listing_df.filter(~is_sidecar)
        .withColumn("stem", stem)
        .withColumn(output_col, try_url_decode(try_url_decode(F.col("stem"))))
    )
    if sidecars_df.isEmpty():
        return decoded_df.drop("stem")
    contents_df = filter_by_extension(scan_df, SIDECAR_EXTENSION).selectExpr(
        "_metadata.file_name", "string(content) AS aliased"
    )
    aliases_df = sidecars_df.join(contents_df, "file_name", "left")
    aliases_df = aliases_df.selectExpr(
        "substring_index(file_name, '.', 1) AS stem", "coalesce(aliased, '') AS aliased"
    )
    return (
        decoded_df.join(aliases_df, "stem", "left")
        .withColumn(output_col, F.coalesce("aliased", output_col))
        .drop("stem", "aliased")
    )


def try_url_decode(text: Column) -> Column:
    """Decode one layer of percent-encoding, returning the input unchanged if it is malformed."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
