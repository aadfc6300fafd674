"""Builders for small test inputs. All incidents, locations and files are synthetic."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexbeat.sources.tables import SCHEMAS
from hexbeat.vocabulary import Vocabulary

CATEGORIES = {
    "Vol de vélo": "Bike theft",
    "Larcin / dépôt": "Pilfering",
    "Effraction": "Forced entry",
    "Dégradation": "Damage",
    "Extorsion": "Extortion",
    "Atteinte à la vie": "Grave harm",
}
SHIFT_LABELS = {"jour": "day", "soir": "evening", "nuit": "night"}
VOCABULARY_ROWS = [
    (kind, term, lang, label, display_pos)
    for kind, labels in (("category", CATEGORIES), ("shift", SHIFT_LABELS))
    for display_pos, (term, english_label) in enumerate(labels.items(), 1)
    for lang, label in (("fr", term), ("en", english_label))
]
VOCABULARY = Vocabulary(VOCABULARY_ROWS)

CSV_HEADER = "CATEGORIE,DATE,QUART,PDQ,LONG,LAT"

# Degrees per test map unit. A power of two avoids rounding errors, so boundary points lie exactly on edges.
MAP_UNIT_DEGREES = 1 / 256


def to_lon_lat(x: float, y: float) -> tuple[float, float]:
    """Convert map units to a longitude and latitude in the service area."""
    return -74 + x * MAP_UNIT_DEGREES, 46 + y * MAP_UNIT_DEGREES


def make_ring(*vertices: tuple[float, float]) -> list[list[float]]:
    return [list(to_lon_lat(*vertex)) for vertex in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Build a counter-clockwise rectangular ring. Reverse it for a hole."""
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_incident(
    category: str | None = "Effraction",
    day: str | date | None = "2024-03-01",
    shift: str | None = "jour",
    precinct: int | None = 1,
    place: tuple[float | None, float | None] = to_lon_lat(0.5, 0.5),
) -> tuple:
    """Build an incident tuple of category, date, shift, precinct, longitude and latitude."""
    return (
        category,
        date.fromisoformat(day) if isinstance(day, str) else day,
        shift,
        precinct,
        *place,
    )


def update(
    update_id: int,
    seq: int,
    issued_at: str,
    values: tuple | None,
    received_at: str | None = None,
) -> tuple:
    """Build an update row: a correction to ``values``, or a withdrawal if ``values`` is None."""
    timestamps = (
        datetime.fromisoformat(timestamp)
        for timestamp in (issued_at, received_at or issued_at)
    )
    return update_id, seq, values is None, *timestamps, *(values or [None] * 6)


def make_arrow_table(name_or_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl)))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, name_or_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, given a known table name or a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(name_or_ddl, rows))


def incidents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "incidents", [(seq, *row) for seq, row in enumerate(rows)])


def zones(
    spark: SparkSession, shapes: Iterable[list | None], layer: str = "town"
) -> DataFrame:
    return make_df(
        spark,
        "zones",
        [(zone_id, layer, 100.0, shape) for zone_id, shape in enumerate(shapes)],
    )


def make_square_grid(spark: SparkSession, width: int, height: int = 1) -> DataFrame:
    """Create a grid of unit-square zones with IDs in row-major order."""
    return zones(
        spark,
        [[[make_box(x, y, x + 1, y + 1)]] for y in range(height) for x in range(width)],
    )


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as Parquet. Omitted tables are empty, except the vocabulary, which gets default rows."""
    for name in SCHEMAS:
        rows = tables.get(name, VOCABULARY_ROWS if name == "vocabulary" else [])
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_csv_bytes(*lines: str, ending: str = "\n") -> bytes:
    return "".join(line + ending for line in lines).encode("latin-1")


def make_shapefile(
    records: Sequence[tuple[list | None, str, str]], encoding: str = "utf-8"
) -> tuple[bytes, bytes, bytes]:
    """Encode (rings, population string, name) records as .shp, .shx and .dbf bytes. Rings are written as given."""
    bodies = [
        _encode_polygon_record(rings) if rings else struct.pack("<i", 0)
        for rings, _, _ in records
    ]
    offsets = accumulate((8 + len(body) for body in bodies), initial=100)
    shp = b"".join(
        struct.pack(">ii", record_number, len(body) // 2) + body
        for record_number, body in enumerate(bodies, 1)
    )
    shx = b"".join(
        struct.pack(">ii", offset // 2, len(body) // 2)
        for offset, body in zip(offsets, bodies)
    )
    fields = struct.pack("<11sc4xB15x", b"NOM", b"C", 20) + struct.pack(
        "<11sc4xB15x", b"POP", b"N", 10
    )
    rows = b"".join(
        b" " + name.encode(encoding).ljust(20) + population.encode().rjust(10)
        for _, population, name in records
    )
    dbf = (
        struct.pack("<B3xIHH20x", 3, len(records), 97, 31)
        + fields
        + b"\r"
        + rows
        + b"\x1a"
    )
    return _with_header(shp), _with_header(shx), dbf


def _encode_polygon_record(rings: list) -> bytes:
    coords = [coord for ring in rings for point in ring for coord in point]
    ring_offsets = list(accumulate(map(len, rings), initial=0))[:-1]
    return struct.pack(
        f"<i32xii{len(rings)}i{len(coords)}d",
        5,
        len(rings),
        len(coords) // 2,
        *ring_offsets,
        *coords,
    )


def _with_header(content: bytes) -> bytes:
    return (
        struct.pack(">i20xi", 9994, 50 + len(content) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + content
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
