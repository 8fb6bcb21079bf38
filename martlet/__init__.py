"""martlet: warehouse and data-mart jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   - typed readers for flight files, taxi CSV lines, pipe-delimited
                  load files and the raw game tables; Parquet/CSV/JDBC sinks.
* ``functions`` - column expressions (text parsing, exact rounding, hash keys).
* ``operators`` - reusable DataFrame operators (latest row per key, versioned
                  history, as-of lookup, size-checked broadcast).
* ``plans``     - the marts, warehouse loads and analyses built from them.
* ``streaming`` - Structured Streaming jobs that keep marts current.
"""

__version__ = "0.1.0"
