"""cardlake: credit-card and loan analytics on Spark.

The package loads raw customer, branch, transaction and loan-service feeds into a
key-checked warehouse, applies customer changes in bulk, and answers lookups and
reports as lazy DataFrame plans.

Layout:

* ``functions``  column expressions (text, dates, money, validation rules)
* ``sources``    feed readers, JSON/JDBC/HTTP connectors, versioned table folders
* ``operators``  reusable DataFrame operators (cleaning, integrity, top-k, ...)
* ``plans``      the jobs: loading, lookups, reports, loans, customer changes
* ``streaming``  Structured Streaming versions of the ingest and report jobs
"""

__all__ = ["session"]
