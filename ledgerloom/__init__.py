"""ledgerloom: finance, payroll and workforce analytics as Spark DataFrame jobs.

Layout:

* ``sources``   declared table schemas, loaders and idempotent writers
* ``functions`` column helpers (money rounding, month stepping, labels)
* ``operators`` business operators, each a lazy ``DataFrame -> DataFrame`` function
* ``plans``     named jobs that read the business tables from a folder and run an operator
* ``streaming`` Structured Streaming forms of the event-driven jobs
"""

__version__ = "0.1.0"
