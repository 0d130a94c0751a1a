"""tablewright: table, stream and model jobs written as plain PySpark.

Every public function takes Spark DataFrames (or a folder of Parquet tables)
and returns DataFrames, so Catalyst plans the whole job and the work is
spread over the cluster. Modules:

- ``sources``: file, catalog, document, search-index and database I/O.
- ``functions``: column expressions (dates, vectors, text, JSON).
- ``operators``: relational building blocks (joins, aggregates, profiles,
  snapshot synchronisation, parsing, search).
- ``models``: feature preparation, clustering, classification, regression,
  recommendation and scoring on MLlib.
- ``streaming``: Structured Streaming jobs (windowed counts, routing, sinks).
- ``plans``: the named jobs that bind the operators to the project tables.
"""

__version__ = "0.1.0"


def _ship_to_workers() -> None:
    """Serialise this package's functions and classes by value in Spark tasks, so the
    Python workers need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_to_workers()
