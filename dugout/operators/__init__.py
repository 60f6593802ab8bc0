"""DataFrame operators: repairs, contracts, integrity filters, history, graphs, similarity and models.

Each takes and returns DataFrames built from Spark's own expressions; none
gathers data on the driver beyond a handful of counts.
"""
