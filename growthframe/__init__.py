"""growthframe: product and marketing analytics as Spark jobs.

The package is organised by layer:

* ``sources``   -- reading raw tables (Parquet, JDBC) and writing result tables.
* ``functions`` -- Column expressions: UTC calendar helpers, p-values, text cleaning.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (deduplication,
  rank tests, multiple-testing correction, distributions, top-k).
* ``plans``     -- the analytics jobs themselves, one module per domain
  (sessions, payments, cohorts, experiments, loyalty, churn, text, venues, reports).
* ``streaming`` -- Structured Streaming versions of the ingest and live metrics.

Every job takes a SparkSession and the folder holding the raw tables, and
returns a lazily evaluated DataFrame.
"""

__version__ = "0.1.0"
