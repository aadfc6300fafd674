"""The distance and delay bins of the triggering kernel, and the counts of prior incidents in each bin.

Ring 0 is an incident's own grid cell. Rings 0 to r together cover the 3x3 blocks around it, with blocks
``2 ** (r - 1)`` cells wide. Delay bins also double in length, so doubling the maximum distance or delay costs one more
bin. Prior incidents are counted from daily block totals, never pairwise. Counting is partitioned by tile, so an
incident is shuffled once for its own tile and once for each tile that it borders, rather than once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.operators.counting import WEIGHT_COL
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_DEGREE = 1000
BLOCK_COLUMNS = ["ring", "block_x", "block_y"]
# A tile is 2**TILE_BITS cells wide. It receives individual cells for the first INNER_RINGS and block totals beyond.
TILE_BITS = 6
INNER_RINGS = 6
# Number of (cell, day) rows per page. A page is compressed, and later evaluated, as a unit.
PAGE_ROWS = 1024

_TILE_COLUMNS = ["tile_x", "tile_y"]
_PAGE_SCHEMA = pa.schema(
    {"n_rows": pa.int32(), "item_bytes": pa.int32(), "counts": pa.binary()}
)
_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


@dataclass(frozen=True)
class Kernel:
    """The number of rings and delay bins. The defaults cover 0.016 to 0.031 degrees and 112 days."""

    n_rings: int = 6
    n_delays: int = 6

    @property
    def delays(self) -> list[range]:
        """The delay bins in days: 1 to 2, 3 to 7, 8 to 14, 15 to 28, and so on."""
        edges = [0, 2, *(7 * 2**exponent for exponent in range(self.n_delays - 1))]
        return [range(lower + 1, upper + 1) for lower, upper in pairwise(edges)]

    @property
    def bins(self) -> list[tuple[int, range]]:
        return list(product(range(self.n_rings), self.delays))


def ring_cell_count(ring: int) -> int:
    return (1, 8)[ring] if ring < 2 else 27 * 4 ** (ring - 2)


def mean_ring_distance(ring: int) -> float:
    """Return the mean distance in cells from an incident to a ring's cells, counting a diagonal step as one."""
    return ring if ring < 2 else 2.4 * 2 ** (ring - 2)


def explode_ring_blocks(cells: DataFrame, kernel: Kernel) -> DataFrame:
    """Explode each row into one per ring, adding the ``BLOCK_COLUMNS`` of the block containing its cell ``x``, ``y``."""
    block_exprs = [
        f"shiftright({axis}, greatest(ring - 1, 0)) AS block_{axis}" for axis in "xy"
    ]
    return cells.selectExpr(
        "*", f"explode(sequence(0, {kernel.n_rings - 1})) AS ring"
    ).selectExpr("*", *block_exprs)


def explode_neighbour_blocks(blocks: DataFrame) -> DataFrame:
    """Replicate each row to the 3x3 neighbourhood of its block. Rows of ring 0 stay in their own block."""
    exploded = blocks.selectExpr(
        "*", "explode(IF(ring = 0, array(4), sequence(0, 8))) AS move"
    )
    neighbour_exprs = {
        "block_x": "int(block_x + move % 3 - 1)",
        "block_y": "int(block_y + move DIV 3 - 1)",
    }
    return exploded.withColumns(
        {name: F.expr(expr) for name, expr in neighbour_exprs.items()}
    ).drop("move")


def count_prior_incidents(cell_days: DataFrame, kernel: Kernel) -> DataFrame:
    """Return the weight and prior incident counts of each (cell, day), as compressed pages for ``unpack_ring_counts``.

    Each ring has one count per delay bin, followed by its total over all days. A tile receives at most one row per
    calendar day for each cell or block in range, which bounds its size regardless of incident volume.
    """

    def nearby_tiles_expr(axis: str) -> str:
        margin = 2 ** _block_bits(min(kernel.n_rings, INNER_RINGS) - 1)
        first, last = (
            f"shiftright({axis} + {shift}, {TILE_BITS})" for shift in (-margin, margin)
        )
        return f"explode(sequence({first}, {last})) AS tile_{axis}"

    def count_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_build_tile_pages(tile, kernel)), _PAGE_SCHEMA)

    tile_rows = cell_days.selectExpr(
        "*", "0 AS ring", nearby_tiles_expr("x")
    ).selectExpr("*", nearby_tiles_expr("y"))
    if kernel.n_rings > INNER_RINGS:
        tile_rows = tile_rows.unionByName(_aggregate_outer_blocks(cell_days, kernel))
    return tile_rows.groupBy(*_TILE_COLUMNS).applyInArrow(
        count_tile, "n_rows int, item_bytes int, counts binary"
    )


def unpack_ring_counts(
    pages: pa.RecordBatch, kernel: Kernel
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decompress each page and yield its row weights, prior incident counts by bin, and ring totals by bin."""
    n_columns = 1 + kernel.n_rings * (kernel.n_delays + 1)
    for page in pages.to_pylist():
        n_rows = page["n_rows"]
        item_bytes = page["item_bytes"]
        content = pa.decompress(page["counts"], n_columns * n_rows * item_bytes, "zstd")
        values = np.column_stack(
            list(np.frombuffer(content, np.uint8).reshape(item_bytes, -1))
        )
        rows = (
            values.view(f"i{item_bytes}")
            .reshape(n_columns, n_rows)
            .T.astype(float, order="C")
        )
        rings = rows[:, 1:].reshape(n_rows, kernel.n_rings, -1)
        yield rows[:, 0], rings[:, :, :-1].reshape(n_rows, -1), np.repeat(
            rings[:, :, -1], kernel.n_delays, axis=1
        )


def _block_bits(ring: int) -> int:
    return max(ring - 1, 0)


def _aggregate_outer_blocks(cell_days: DataFrame, kernel: Kernel) -> DataFrame:
    """Return the daily totals of the blocks in range of each tile and outer ring, located at each block's corner cell."""
    outer_blocks = explode_ring_blocks(cell_days, kernel).filter(
        F.col("ring") >= INNER_RINGS
    )
    daily_totals = outer_blocks.groupBy(*BLOCK_COLUMNS, "day").agg(
        F.sum(WEIGHT_COL).alias(WEIGHT_COL)
    )
    histories = daily_totals.groupBy(*BLOCK_COLUMNS).agg(
        F.collect_list(F.struct("day", WEIGHT_COL)).alias("days")
    )
    tile_blocks = outer_blocks.selectExpr(
        *BLOCK_COLUMNS,
        *[f"shiftright({axis}, {TILE_BITS}) AS tile_{axis}" for axis in "xy"],
    )
    neighbours = explode_neighbour_blocks(tile_blocks.distinct()).distinct()
    corner_exprs = [f"shiftleft(block_{axis}, ring - 1) AS {axis}" for axis in "xy"]
    return neighbours.join(histories, BLOCK_COLUMNS).selectExpr(
        *_TILE_COLUMNS, "ring", *corner_exprs, "inline(days)"
    )


def _build_tile_pages(tile: pa.Table, kernel: Kernel) -> Iterator[dict]:
    tile = tile.sort_by([(name, "ascending") for name in ("x", "y", "day")])
    x, y, day, weight, row_ring = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("x", "y", "day", WEIGHT_COL, "ring")
    )
    tile_x, tile_y = (tile[name][0].as_py() for name in _TILE_COLUMNS)
    local_idx = np.flatnonzero(
        (row_ring == 0) & (x >> TILE_BITS == tile_x) & (y >> TILE_BITS == tile_y)
    )
    if not len(local_idx):
        return
    delay_edges = np.array([0, *(delays[-1] for delays in kernel.delays)])
    columns = [_downcast_counts(weight[None, local_idx])]
    inner_counts = 0
    for ring in range(kernel.n_rings):
        bits = _block_bits(ring)
        mask = row_ring == (ring if ring >= INNER_RINGS else 0)
        block = (x >> bits << 32) + (y >> bits)
        offsets = [(dx << 32) + dy for dx, dy in _NEIGHBOUR_OFFSETS] if ring else [0]
        counts = _count_neighbours(
            block[local_idx],
            day[local_idx],
            (block[mask], day[mask], weight[mask]),
            offsets,
            delay_edges,
        )
        columns.append(_downcast_counts(counts - inner_counts))
        inner_counts = counts
    for start in range(0, len(local_idx), PAGE_ROWS):
        page = _downcast_counts(
            np.vstack([part[:, start : start + PAGE_ROWS] for part in columns])
        )
        # Byte-shuffle for better compression: low bytes first, then the high bytes, which are nearly all zero.
        compressed = pa.compress(
            page.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True
        )
        yield {
            "n_rows": page.shape[1],
            "item_bytes": page.itemsize,
            "counts": compressed,
        }


def _count_neighbours(
    blocks: np.ndarray,
    days: np.ndarray,
    events: tuple[np.ndarray, ...],
    offsets: list[int],
    delay_edges: np.ndarray,
) -> np.ndarray:
    """Count the ``events`` at the given block ``offsets``: one column per (block, day), by delay bin and then in total."""
    targets, target_idx = np.unique(blocks, return_inverse=True)
    sources, source_idx = np.unique(events[0], return_inverse=True)
    # Keys pack (block, day). Days are biased by 2**31 so that subtracting a delay stays within the block's key range.
    source_keys, key_idx = np.unique(
        (source_idx << 32) + 2**31 + events[1], return_inverse=True
    )
    neighbours = sources + np.array(offsets)[:, None]
    target_pos = np.searchsorted(targets, neighbours)
    offset_idx, entry_idx = np.nonzero(
        (targets.take(target_pos, mode="clip") == neighbours)[:, source_keys >> 32]
    )
    keys = (target_pos[offset_idx, source_keys[entry_idx] >> 32] << 32) + source_keys[
        entry_idx
    ] % 2**32
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    prefix_sums = np.append(
        0, np.cumsum(np.bincount(key_idx, events[2])[entry_idx[order]], dtype=int)
    )
    counts = -np.diff(
        prefix_sums[
            np.searchsorted(
                keys, (target_idx << 32) + 2**31 + days - delay_edges[:, None]
            )
        ],
        axis=0,
    )
    totals = np.diff(
        prefix_sums[np.searchsorted(keys, np.arange(len(targets) + 1) << 32)]
    )
    return np.vstack([counts, totals[target_idx]])


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - np.abs(counts).max()))
