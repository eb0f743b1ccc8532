"""pulsegraph: analytics for a social fitness app, written as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - typed readers for the raw tables and log lines, and sinks.
* ``functions`` - shared column expressions (time zones, ids, genders, top-k).
* ``operators`` - table-to-table computations, one module per domain.
* ``plans``     - named jobs that read a folder of tables and run operators
                  with their production parameters.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
