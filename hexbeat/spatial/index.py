"""Grid indexes for joining points to the bounding boxes and shapes that contain them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.joins import estimate_fixed_row_bytes, lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.spatial.trapezoids import CONTAINS_POINT, decompose_into_trapezoids

# Cells at each grid level are 2**LEVEL_BITS times as wide and high as those of the previous level.
LEVEL_BITS = 5
# Cell size is doubled, up to MAX_DOUBLINGS times per axis, until the average box touches at most COPIES_PER_BOX cells.
COPIES_PER_BOX = 2.25
MAX_DOUBLINGS = 10
# A hot cell, one with more boxes than this, is split into latitude strips of one to two times BOXES_PER_STRIP boxes.
MAX_BOXES_PER_CELL = 128
BOXES_PER_STRIP = 12
# Up to this many hot cells are inlined in the query plan as literals. Beyond that, they are looked up with a join.
MAX_LISTED_CELLS = 1000

_WIDTH_BITS = "int(ceil(log2(greatest(east - west, 1e-9))))"
_HEIGHT_BITS = "int(ceil(log2(greatest(north - south, 1e-9))))"


class Log2Size(NamedTuple):
    """A width and a height in degrees, each rounded up to a power of two and stored as its exponent."""

    width_bits: int
    height_bits: int

    def levels_of(self, box_sizes: np.ndarray) -> np.ndarray:
        """Return the grid level at which each box size is indexed, using this size for the level 0 cells."""
        return ((box_sizes - self).max(axis=1, initial=1) - 1) // LEVEL_BITS

    def spans(self, box_sizes: np.ndarray) -> np.ndarray:
        """Return the width and height of each box, measured in cells of its level."""
        return 2.0 ** (
            box_sizes - self - LEVEL_BITS * self.levels_of(box_sizes)[:, None]
        )


@dataclass(frozen=True)
class Grid:
    """A multi-level rectangular grid sized for a table of boxes (``west``, ``south``, ``east``, ``north``).

    Level 0 cells are at least as large as the median box. Much larger boxes are indexed at a coarser level, which
    bounds the number of cells a box is replicated to. ``max_entries`` is an upper bound on the total number of
    index entries. The methods accept and return SQL expressions.
    """

    cell_size: Log2Size
    levels: tuple[int, ...]
    max_entries: int

    @classmethod
    def fit(cls, boxes: DataFrame) -> Grid:
        """Choose the cell size from a histogram of box sizes, which has one row per log2 width and height."""
        size_rows = (
            boxes.groupBy(F.expr(_WIDTH_BITS), F.expr(_HEIGHT_BITS)).count().collect()
        )
        histogram = np.array(size_rows, np.int64).reshape(-1, 3)
        sizes, counts = histogram[:, :2], histogram[:, 2]
        median = Log2Size(
            *(
                _weighted_median([(row[axis], row["count"]) for row in size_rows])
                for axis in (0, 1)
            )
        )

        def estimate_entries(
            size: Log2Size, round_fn: Callable[[np.ndarray], np.ndarray] = np.asarray
        ) -> float:
            return counts @ (round_fn(size.spans(sizes)) + 1).prod(axis=1)

        doublings = product(range(MAX_DOUBLINGS + 1), repeat=2)
        entry_budget = COPIES_PER_BOX * counts.sum()
        best_size = min(
            (
                Log2Size(median.width_bits + x_bits, median.height_bits + y_bits)
                for x_bits, y_bits in doublings
            ),
            key=lambda size: (
                max(estimate_entries(size), entry_budget),
                sum(size),
                estimate_entries(size),
            ),
        )
        return cls(
            best_size,
            tuple(sorted({0, *best_size.levels_of(sizes).tolist()})),
            int(estimate_entries(best_size, np.ceil)),
        )

    def box_level(self) -> str:
        """Return the grid level at which the row's box is indexed."""
        x_excess, y_excess = (
            f"{bits} - ({cell_bits})"
            for bits, cell_bits in zip((_WIDTH_BITS, _HEIGHT_BITS), self.cell_size)
        )
        return (
            f"int((greatest({x_excess}, {y_excess}, 1) - 1) DIV {LEVEL_BITS})"
            if len(self.levels) > 1
            else "0"
        )

    def cell(self, lon: str, lat: str, level: str | int) -> str:
        """Return the key of the cell at ``level`` that contains a point."""
        return f"xxhash64({level}, {self._number(0, lon, level)}, {self._number(1, lat, level)})"

    def cover(self, boxes: DataFrame, level: str) -> DataFrame:
        """Explode each box into one row per cell it touches at ``level``, adding ``_row`` and the key ``_cell``."""

        def explode_range_sql(axis: int, low: str, high: str) -> str:
            return f"explode(sequence({self._number(axis, low, level)}, {self._number(axis, high, level)}))"

        return (
            boxes.selectExpr("*", f"{explode_range_sql(0, 'west', 'east')} AS _column")
            .selectExpr("*", f"{explode_range_sql(1, 'south', 'north')} AS _row")
            .selectExpr(
                *boxes.columns, "_row", f"xxhash64({level}, _column, _row) AS _cell"
            )
        )

    def in_cells(self, axis: int, coord: str, level: str | int) -> str:
        """Convert a longitude (axis 0) or latitude (axis 1) to cell units. Scaling by a power of two is exact."""
        return f"({coord} * pow(2, {-self.cell_size[axis]} - {LEVEL_BITS} * {level}))"

    def _number(self, axis: int, coord: str, level: str | int) -> str:
        return f"floor{self.in_cells(axis, coord, level)}"


def _weighted_median(weighted_values: list[tuple[int, int]]) -> int:
    ordered = sorted(weighted_values)
    cum_weights = list(accumulate(weight for _, weight in ordered))
    return next(
        (
            value
            for (value, _), cum_weight in zip(ordered, cum_weights)
            if 2 * cum_weight >= cum_weights[-1]
        ),
        0,
    )


class BoxIndex:
    """Boxes indexed by grid cell, reusable across joins with any number of point tables (``lon``, ``lat``).

    ``condition`` is the join predicate between a point and a row of ``boxes``. It must never be true outside that
    row's box. A point and a box share at most one cell, so matches need no deduplication.
    """

    def __init__(
        self, boxes: DataFrame, keys: Sequence[str], condition: Column
    ) -> None:
        boxes = materialize(boxes)
        self.grid = Grid.fit(boxes)
        self._keys, self._condition = keys, condition
        level = self.grid.box_level()
        # Vertical extent of a box within a cell, from 0 at the cell's southern edge to 1 at its northern edge.
        bottom = f"greatest({self.grid.in_cells(1, 'south', level)} - _row, 0)"
        top = f"least({self.grid.in_cells(1, 'north', level)} - _row, 1)"
        entries_df = self.grid.cover(boxes, level)
        cell_stats_df = entries_df.groupBy("_cell").agg(
            F.count("*").alias("n"), F.expr(f"sum({top} - {bottom}) AS height")
        )
        # Strips are no thinner than the cell's average box, so splitting a cell at most triples its entries.
        n_strips = f"shiftleft(1, int(log2(n / greatest(height, {BOXES_PER_STRIP}))))"
        hot_cell = F.expr(
            f"IF(n > {MAX_BOXES_PER_CELL}, struct(_cell, {n_strips} AS _strips), NULL) AS full"
        )
        counts_df = cell_stats_df.groupBy(hot_cell).agg(
            F.expr(f"sum(IF(n > {MAX_BOXES_PER_CELL}, 3 * n, n)) AS n")
        )
        count_rows = counts_df.orderBy("n").take(MAX_LISTED_CELLS + 1)
        if len(count_rows) <= MAX_LISTED_CELLS:
            self.n_entries = sum(row.n for row in count_rows)
            self._full = [row.full for row in count_rows if row.full]
        else:
            counts_df = materialize(counts_df)
            self.n_entries = counts_df.agg(F.sum("n")).first()[0]
            self._full = materialize(
                counts_df.filter("full IS NOT NULL").select("full.*")
            )
        strips_sql = (
            f"explode(sequence(floor({bottom} * _strips), floor({top} * _strips)))"
        )
        self.entries = self._in_strips(entries_df, strips_sql).drop("_row")

    def matches(self, points: DataFrame) -> DataFrame:
        """Return one row per point and matching box, with the point's columns and the box's ``keys``."""
        return self._join(points, self.grid.levels, "inner")

    def unmatched(self, points: DataFrame) -> DataFrame:
        """Return the points that match no box."""
        for level in self.grid.levels:
            points = self._join(points, [level], "left_anti")
        return points

    def matches_or_null(self, points: DataFrame) -> DataFrame:
        """Left join points to boxes: like ``matches``, plus one row with null keys per unmatched point."""
        if len(self.grid.levels) > 1:
            return self.matches(points).unionByName(
                self.unmatched(points), allowMissingColumns=True
            )
        return self._join(points, self.grid.levels, "left")

    def _join(self, points: DataFrame, levels: Sequence[int], how: str) -> DataFrame:
        if len(levels) > 1:
            level = "_level"
            points = points.withColumn("_level", F.explode(F.lit(list(levels))))
        else:
            [level] = levels
        grid_y = self.grid.in_cells(1, "lat", level)
        with_cell_df = points.selectExpr(
            "*", f"{self.grid.cell('lon', 'lat', level)} AS _cell"
        )
        keyed_df = self._in_strips(
            with_cell_df, f"floor(({grid_y} - floor{grid_y}) * _strips)"
        )
        index_bytes = self.n_entries * estimate_fixed_row_bytes(self.entries)
        joined_df = lookup_join(
            keyed_df,
            self.entries,
            ["_cell"],
            how,
            condition=self._condition,
            lookup_bytes=index_bytes,
        )
        return joined_df.drop(
            "_level", *[name for name in self.entries.columns if name not in self._keys]
        )

    def _in_strips(self, df: DataFrame, strip_sql: str) -> DataFrame:
        """Replace ``_cell`` with a per-strip join key. Cells that are not hot use strip 0 and keep their key."""
        if isinstance(self._full, DataFrame):
            with_strip_count_df = lookup_join(df, self._full, ["_cell"], "left").fillna(
                {"_strips": 0}
            )
        elif self._full:
            cells_by_strip_count = defaultdict(list)
            for cell, n_strips in sorted(self._full):
                cells_by_strip_count[n_strips].append(f"{cell}L")
            cases = " ".join(
                f"WHEN _cell IN ({', '.join(cells)}) THEN {n}"
                for n, cells in cells_by_strip_count.items()
            )
            with_strip_count_df = df.selectExpr(
                "*", f"CASE {cases} ELSE 0 END AS _strips"
            )
        else:
            return df
        with_strip_df = with_strip_count_df.selectExpr("*", f"{strip_sql} AS _strip")
        return with_strip_df.withColumn("_cell", F.expr("_cell ^ _strip")).drop(
            "_strips", "_strip"
        )


class ShapeIndex(BoxIndex):
    """Point-in-polygon join against a layer of shapes (``key``, ``polygons``).

    Containment is planar and strict: a point on a ring or in a hole is outside. Shapes may overlap.
    """

    def __init__(self, shapes: DataFrame, key: str = "zone_id") -> None:
        super().__init__(
            decompose_into_trapezoids(shapes, key), [key], F.expr(CONTAINS_POINT)
        )
