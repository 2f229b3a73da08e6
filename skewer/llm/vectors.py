"""Embedding vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.top_k import quantised


def whole_vectors(embeddings: DataFrame, scale: int, *carried: str) -> tuple[DataFrame, int]:
    """``vec_id``, ``x`` = floor(``scale`` * component) and other columns, with the vectors' length.

    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do those of another length than most have. The length is 0 if no
    vector is left.
    """
    vectors = (embeddings.select("vec_id", quantised(F.col("embedding"), scale).alias("x"), *carried)
               .where(F.size("x") > 0))
    usual = vectors.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0
    return vectors.where(F.size("x") == width), width


def matrix(batch: pa.RecordBatch, width: int, column: str = "x") -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(-1, width)
