"""skewer: batch analytics jobs on Spark DataFrames.

Customer and purchase reports, skew-aware joins, grid-partitioned spatial
joins, distance outliers, relative grid density, k-means, PageRank, raw CSV
and multi-line JSON ingestion, streaming aggregates and synthetic data
generators. Every operator takes and returns DataFrames and is planned by
Catalyst; see README.md for the layout.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
