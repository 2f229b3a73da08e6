"""Square cells of bounded content: small where points are dense.

Every point is counted in its cell of each size at once. A cell is one of the
result if it need not be divided and the cell around it was. Counts are summed
up within tasks first, so a dense spot costs no task more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.functions.grid import cell_index, in_extent
from skewer.operators.weights import collapse
from skewer.session import new_work_dir


def adaptive_cells(points: DataFrame, max_points: int = 100, extent: int = 10_000) -> DataFrame:
    """``x, y, side, n_points`` of each cell that holds points.

    The first cell covers 1..``extent`` with a power of two as side. Cells with more
    than ``max_points`` point rows are cut into four until their side is 1.
    Points outside 1..``extent`` are left out.
    """
    spark = points.sparkSession
    root = 1 << max(0, extent - 1).bit_length()
    corner = lambda name, side: cell_index(name, side) * side + 1
    sides = [root >> level for level in range(root.bit_length())]
    cells = F.array(*(F.struct(corner("x", side).alias("x"), corner("y", side).alias("y"),
                               F.lit(side).cast("long").alias("side"), F.col("w").alias("n")) for side in sides))
    path = f"{new_work_dir(spark, 'cells')}/counts"
    (collapse(points.where(in_extent("x", "y", extent)), ["x", "y"]).select(F.inline(cells))
     .groupBy("x", "y", "side").agg(F.sum("n").alias("n_points")).write.parquet(path))
    counts = spark.read.schema("x long, y long, side long, n_points long").parquet(path)
    whole = counts.where((F.col("n_points") <= max_points) | (F.col("side") == 1))
    around = lambda name: F.floor((F.col(name) - 1) / (2 * F.col("side"))) * 2 * F.col("side") + 1
    divided = counts.where((F.col("n_points") > max_points) & (F.col("side") > 1)).select(
        F.col("x").alias("px"), F.col("y").alias("py"), F.col("side").alias("pside"))
    inner = whole.join(divided, (around("x") == F.col("px")) & (around("y") == F.col("py"))
                       & (2 * F.col("side") == F.col("pside")), "left_semi")
    return whole.where(F.col("side") == root).union(inner)
