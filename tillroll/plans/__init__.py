"""Jobs over a warehouse folder of tables (``<folder>/<table>.parquet``).

``reports``, ``upkeep`` and ``streams`` hold one job per report or task, each
taking ``(spark, folder)`` plus optional parameters and returning a
DataFrame.  ``jobs`` holds the writing jobs they build on, which take
DataFrames and explicit locations.
"""
