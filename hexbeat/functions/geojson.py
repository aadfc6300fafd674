"""Column expressions for serializing and parsing GeoJSON (RFC 7946)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, writing null fields instead of omitting them."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_key_prefix(name: Column) -> Column:
    """Return the quoted key and colon that precede a value in a JSON object."""
    json_array = to_json_with_nulls(F.array(name))
    return F.concat(
        F.substr(json_array, F.lit(2), F.length(json_array) - 2), F.lit(":")
    )


def point_geometry(lon: Column, lat: Column) -> Column:
    """Serialize a position as a Point, longitude first."""
    return _geometry_json("Point", F.array(lon, lat))


def shape_geometry(polygons: Column) -> Column:
    """Serialize one polygon as a Polygon, several as a MultiPolygon, and null as JSON ``null``."""
    return (
        F.when(polygons.isNull(), "null")
        .when(F.size(polygons) == 1, _geometry_json("Polygon", polygons[0]))
        .otherwise(_geometry_json("MultiPolygon", polygons))
    )


def feature(feature_id: Column, properties: Column, geometry: Column) -> Column:
    """Build a single-line Feature from a numeric id, a struct or map of properties, and a geometry JSON string."""
    return feature_from_json(feature_id, to_json_with_nulls(properties), geometry)


def feature_from_json(
    feature_id: Column, properties: Column, geometry: Column
) -> Column:
    """Like ``feature``, but for properties that are already serialized as JSON."""
    return F.concat(
        F.lit('{"type":"Feature","id":"'),
        feature_id.cast("string"),
        F.lit('","properties":'),
        properties,
        F.lit(',"geometry":'),
        geometry,
        F.lit("}"),
    )


def parse_polygons(geometry: Column) -> Column:
    """Parse a ``struct<type string, coordinates string>`` geometry into polygons. Inverse of ``shape_geometry``."""
    wrapped = F.when(
        geometry["type"] == "Polygon",
        F.concat(F.lit("["), geometry["coordinates"], F.lit("]")),
    )
    return F.from_json(
        wrapped.otherwise(geometry["coordinates"]), "array<array<array<array<double>>>>"
    )


def _geometry_json(geometry_type: str, coordinates: Column) -> Column:
    return F.to_json(
        F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )
