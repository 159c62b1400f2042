"""Compliance reporting for a retail bank, written as Spark DataFrame jobs.

The package turns raw customer, account, transaction and branch extracts into
an anti-money-laundering (AML) transaction extract, a per-branch summary, data
quality reports, monitoring analytics and restartable incremental and
streaming loads. Every job is a composition of Spark's built-in DataFrame and
SQL operators, so Catalyst plans it and the work is spread over the cluster.

Layout:

* ``contracts``   declared schemas and rules of the source and report tables
* ``functions``   column expressions shared by the jobs (normalisation, money)
* ``operators``   reusable DataFrame operators (current versions, connected
                  components, as-of lookups, skew-aware helpers)
* ``sources``     readers (Parquet with declared schemas, JDBC) and the
                  versioned directory tables used for all-or-nothing publishing
* ``plans``       the reports, analytics, quality checks and batch jobs
* ``streaming``   Structured Streaming versions of the landing and alert jobs
"""

__version__ = "0.1.0"
