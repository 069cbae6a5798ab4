"""signet: correlation clustering of large signed graphs on Spark DataFrames.

Edges are DataFrames of ``src LONG, dst LONG, weight DOUBLE``; clusterings are
DataFrames of ``id LONG, cluster_id LONG`` (optionally with key columns such as
``solution`` or ``trial`` in front). Every operator is a plain function from
DataFrames to DataFrames built from Spark SQL joins, aggregates and windows.
"""

__version__ = "0.1.0"
