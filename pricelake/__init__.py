"""pricelake: market price time-series analytics on Spark.

The package loads daily index and commodity closes, derives returns and
rolling risk metrics, validates tables with data-quality checks, builds
report datasets, and moves tick messages through Structured Streaming.

Layout:

* ``sources``   - table readers with declared schemas, landed quote
  normalisation, CSV scan/export, stored-table management, message decoding.
* ``functions`` - column expressions (safe arithmetic, URL parts, hashing,
  bucketing, great-circle distance, display formatting).
* ``operators`` - DataFrame -> DataFrame building blocks (time-series
  windows, risk statistics, data-quality checks, reshaping, sessionisation).
* ``plans``     - end-to-end jobs that read a data set folder and return
  the job's result DataFrame.
* ``streaming`` - Structured Streaming jobs over the message log.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
