"""cardwatch: card-transaction warehousing and rule-based fraud reporting on Spark.

The package is a set of DataFrame-to-DataFrame functions with I/O at the edges:

* ``cardwatch.sources``   - routing landed files, parsing transaction lines, decoding workbooks
* ``cardwatch.functions`` - column expressions shared by every job (parsing, names, predicates)
* ``cardwatch.operators`` - fraud rules, type-2 terminal history, key and data-quality checks
* ``cardwatch.plans``     - writers and the daily / backfill runs that compose the operators
* ``cardwatch.streaming`` - Structured Streaming ingest of feed files and running alerts
"""

__version__ = "0.1.0"
