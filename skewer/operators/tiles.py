"""Work on what lies close together, one square tile of the plane at a time.

Spark brings the points of a tile to one task, with all that lies in the tile or near
it. Only what is near a border is copied, so little more than the input is moved,
however many pairs of neighbours there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of a tile, unless neighbours may be farther apart than a fourth of it.
TILE = 200


def _tile(v: Column, side: int) -> Column:
    return F.floor(v / side).cast("long")


def per_tile(points: DataFrame, reach: int, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Rows that ``work`` returns for the ``points`` in each tile and up to ``reach`` outside it.

    Those in the tile itself are marked ``own``.
    """
    side = max(TILE, 4 * reach)
    x, y = F.col("x"), F.col("y")
    touched = lambda v: F.explode(F.sequence(_tile(v - reach, side), _tile(v + reach, side)))
    own = (F.col("tile_x") == _tile(x, side)) & (F.col("tile_y") == _tile(y, side))
    placed = points.withColumn("tile_x", touched(x)).withColumn("tile_y", touched(y)).withColumn("own", own)

    def run(batches):
        tile, held = None, []
        for batch in batches:
            columns, rows = (batch.column(name).to_numpy() for name in ("tile_x", "tile_y"))
            cuts = np.flatnonzero((np.diff(columns) != 0) | (np.diff(rows) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(rows)] if len(rows) else []):
                if held and tile != (columns[start], rows[start]):
                    yield from work(pa.Table.from_batches(held)).to_batches()
                    held = []
                tile = columns[start], rows[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return placed.repartition("tile_x", "tile_y").sortWithinPartitions("tile_x", "tile_y").mapInArrow(run, schema)
