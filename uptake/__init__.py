"""Profile customer tables and predict offer acceptance with Spark.

- ``functions``: column expressions.
- ``operators``: DataFrame operators that take column names and work on any table.
- ``sources``: CSV input, prediction files and tables persisted between runs.
- ``plans``: multi-step batch jobs.
- ``streaming``: Structured Streaming jobs.
- ``queries``: predefined queries over a directory of the insurer's tables.
"""

__version__ = "0.1.0"
