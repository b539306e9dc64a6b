"""ledgerframe: relational and multi-currency ledger jobs on Apache Spark.

Every job is a function from DataFrames to DataFrames, declared with the
DataFrame API so that Catalyst prunes columns, pushes filters into the
Parquet scan and picks join strategies.  Money stays decimal end to end.

Subpackages
-----------
sources    declared table schemas, readers, writers, layouts, ingest
functions  scalar column helpers (rounding, UTC buckets, JSON, text)
operators  reusable relational operators (as-of join, prefix sums,
           top-per-group, mutations, constraint checks)
plans      the ledger, payroll, workforce and shop jobs
streaming  Structured Streaming variants of the ledger jobs
"""

__version__ = "0.1.0"
