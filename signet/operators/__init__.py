"""Graph, clustering, scoring and validation operators over DataFrames."""
