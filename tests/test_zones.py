import json
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexbeat.operators import features, legends, zones
from hexbeat.queries import maps
from hexbeat.sources.tables import read_zones
from tests.builders import (
    VOCABULARY,
    make_box,
    make_df,
    collect_sorted_rows,
    make_square_grid,
)

COUNTS_SCHEMA = "zone_id bigint, category string, n bigint"


def test_empty_zones_are_included_in_means_but_excluded_from_legend_range(spark):
    counts_df = make_df(spark, COUNTS_SCHEMA, [(0, "a", 3), (1, "a", 1)])
    assert collect_sorted_rows(
        zones.compute_zone_means(counts_df, make_square_grid(spark, 4))
    ) == [("a", 1.0)]
    assert collect_sorted_rows(zones.compute_legend_range(counts_df)) == [(3, 1)]
    assert collect_sorted_rows(zones.compute_legend_range(counts_df.limit(0))) == [
        (0, None)
    ]


def test_geojson_export_preserves_special_characters_in_column_names(spark):
    categories = ["Art. 12.4", "a`b"]
    grid_df = make_square_grid(spark, 2)
    matrix_df = zones.pivot_zone_counts(
        make_df(spark, COUNTS_SCHEMA, [(1, "Art. 12.4", 3), (1, "unwanted", 9)]),
        categories,
    )
    assert collect_sorted_rows(matrix_df) == [(1, 3, None)]
    layer_df = zones.attach_zone_geometry(
        zones.densify_zone_matrix(matrix_df, grid_df), grid_df
    )
    assert [
        json.loads(feature_json)
        for _, feature_json in collect_sorted_rows(
            features.to_geojson_features(layer_df)
        )
    ] == [
        {
            "type": "Feature",
            "id": str(x),
            "properties": {"Art. 12.4": 3 * x, "a`b": 0},
            "geometry": {"type": "Polygon", "coordinates": [make_box(x, 0, x + 1, 1)]},
        }
        for x in range(2)
    ]


def test_geojson_export_preserves_exact_zone_geometry_and_counts(spark, medium_dir):
    shapes_by_zone = dict(
        collect_sorted_rows(read_zones(spark, medium_dir), "zone_id", "polygons")
    )
    counts_by_zone = {
        row.zone_id: row[1:]
        for row in maps.dense_zone_matrix(spark, medium_dir).collect()
    }
    rows_by_zone = {
        row.zone_id: row
        for row in maps.attach_zone_geometry(spark, medium_dir).collect()
    }
    geojson_by_zone = dict(maps.geojson_features(spark, medium_dir).collect())
    assert geojson_by_zone.keys() == rows_by_zone.keys() == shapes_by_zone.keys()
    for zone_id, shape in shapes_by_zone.items():
        feature = json.loads(geojson_by_zone[zone_id])
        geometry_type, coordinates = (
            ("Polygon", shape[0])
            if shape and len(shape) == 1
            else ("MultiPolygon", shape)
        )
        assert feature["geometry"] == json.loads(rows_by_zone[zone_id].geometry)
        assert feature["geometry"] == (
            shape and {"type": geometry_type, "coordinates": coordinates}
        )
        assert (
            tuple(feature["properties"].values())
            == rows_by_zone[zone_id][1:-1]
            == counts_by_zone[zone_id]
        )


def test_feature_collection_pagination_is_consistent_across_languages(spark):
    counts_df = make_df(
        spark, "zone_id bigint, category string, n bigint", [(3, "Effraction", 1)]
    )
    features_df = features.build_zone_features(
        counts_df, make_square_grid(spark, 40), VOCABULARY, keep=["layer", "zone_id"]
    )
    pages = {
        row[:3]: json.loads(row.text)
        for row in features.build_feature_collections(
            features_df, ids_per_page=15
        ).collect()
    }
    assert {page["type"] for page in pages.values()} == {"FeatureCollection"}
    assert {
        key: [int(feature["id"]) for feature in page["features"]]
        for key, page in pages.items()
    } == {
        (lang, "town", page): list(range(40))[15 * page :][:15]
        for lang in ("en", "fr")
        for page in range(3)
    }


def within_class_sum_of_squares(values, weights, class_starts):
    class_slices = [slice(*bounds) for bounds in pairwise([*class_starts, len(values)])]
    return sum(
        np.repeat(values[class_slice], weights[class_slice]).var()
        * weights[class_slice].sum()
        for class_slice in class_slices
    )


@settings(deadline=None, max_examples=50)
@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 20), min_size=1, max_size=10)
)
def test_natural_breaks_match_brute_force_optimum(histogram):
    values, weights = np.array(sorted(histogram.items())).T
    n_classes = min(5, len(values))
    min_cost = min(
        within_class_sum_of_squares(values, weights, (0, *split_points))
        for split_points in combinations(range(1, len(values)), n_classes - 1)
    )
    assert within_class_sum_of_squares(
        values, weights, legends.find_optimal_class_starts(values, weights, n_classes)
    ) == pytest.approx(min_cost)


def test_natural_breaks_return_class_bounds_and_statistics(spark):
    counts = [
        (zone_id, "many", n)
        for zone_id, n in enumerate([1, 1, 4, 50, 52, 100, 200, 900])
    ] + [
        (0, "one", 7),
        (1, "one", 7),
    ]
    assert collect_sorted_rows(
        legends.compute_natural_breaks(make_df(spark, COUNTS_SCHEMA, counts))
    ) == [
        ("many", 1, 1, 4, 3, 8.0),
        ("many", 2, 50, 52, 2, 8.0),
        ("many", 3, 100, 100, 1, 8.0),
        ("many", 4, 200, 200, 1, 8.0),
        ("many", 5, 900, 900, 1, 8.0),
        ("one", 1, 7, 7, 2, 0.0),
    ]
