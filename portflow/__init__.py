"""Spark-native toolkit for yearly port-traffic statistics.

The package turns yearly archives of ';'-separated port statistics into clean,
analysis-ready tables: it reads saved download-catalog pages, unpacks archives
on executors, lands each year's files, builds the berthing and cargo fact
tables, checks and cleans their values and publishes them as delimited text
or as an atomically replaced relational table.  On top of the facts it offers
data-quality reports and berth/cargo analytics.

Layout:

* ``functions`` -- column expressions (date parsing, decimal-comma numbers,
  outlier marker, text normalisation, HTML helpers).
* ``sources``   -- readers for the tables, delimited yearly files, landed
  archives and saved catalog pages.
* ``operators`` -- DataFrame-to-DataFrame building blocks (facts, versions,
  intervals, reports, analytics, sketches).
* ``sinks``     -- delimited text, year-partitioned landing and JDBC publishing.
* ``plans``     -- the jobs a user runs, each taking ``(spark, tables_dir)``.
* ``streaming`` -- incremental versions of the fact builds.
"""

__version__ = "0.1.0"

# Functions that run on executors (Pandas UDFs, archive readers) are shipped by
# value, so executors need only PySpark and its Python dependencies, not an
# installed copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # an older cloudpickle without by-value registration
    pass
