"""DataFrame transformations that are independent of the storage layer.

Most are lazy and only build a query plan. Those that need a size, a sample or an intermediate table
to choose a safe plan trigger Spark jobs when called.
"""
