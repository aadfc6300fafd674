"""Replay archived tables as their original files and feeds, for backfills and dry runs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.sources.landing import SIDECAR_EXTENSION, encode_file_stem
from hexbeat.sources.shapefiles import EXTENSIONS
from hexbeat.storage.blobs import write_files


def land_downloads(incident_files: DataFrame, landing_dir: str) -> None:
    """Write rows of the ``incident_files`` table to a landing directory as byte-identical files."""
    file_name_sql = "concat(file_id, '_', released_on, '_', stem, '.csv')"
    _land_files(
        incident_files,
        "publisher",
        {file_name_sql: "coalesce(content, X'')"},
        landing_dir,
    )


def land_layers(zone_files: DataFrame, landing_dir: str) -> None:
    """Write rows of the ``zone_files`` table to a landing directory as byte-identical files."""
    _land_files(
        zone_files,
        "layer",
        {f"concat(stem, '.{ext}')": ext for ext in EXTENSIONS},
        landing_dir,
    )


def _land_files(
    archive_df: DataFrame, name_col: str, file_exprs: dict[str, str], landing_dir: str
) -> None:
    """Write each row's files, preceded by a sidecar file if the encoded stem requires one.

    ``file_exprs`` maps the SQL expression for each file's name to the SQL expression for its content.
    """
    file_exprs = {
        f"concat(stem, '.{SIDECAR_EXTENSION}')": f"IF(stem LIKE '@%', {name_col}, NULL)"
    } | file_exprs
    stack_args = ", ".join(
        f"{name}, binary({content})" for name, content in file_exprs.items()
    )
    with_stem_df = archive_df.withColumn("stem", encode_file_stem(F.col(name_col)))
    files_df = with_stem_df.selectExpr(
        f"stack({len(file_exprs)}, {stack_args}) AS (name, content)"
    )
    write_files(files_df.filter("content IS NOT NULL"), landing_dir)


def successive_batches(
    df: DataFrame, arrival_sql: str, n_batches: int
) -> list[DataFrame]:
    """Split a table into roughly equal batches by ``arrival_sql``, a non-null numeric SQL expression."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    cutoffs = (
        quantiles
        and df.agg(F.percentile_approx(F.expr(arrival_sql), quantiles, 100)).first()[0]
    ) or []
    cutoff_filters = [
        F.lit(False),
        *[F.expr(arrival_sql) <= cutoff for cutoff in cutoffs],
        F.lit(True),
    ]
    return [
        df.filter(up_to_end & ~up_to_start)
        for up_to_start, up_to_end in pairwise(cutoff_filters)
    ]
