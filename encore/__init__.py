"""encore: patron feature engineering and renewal-propensity scoring on Apache Spark.

The package turns raw patron, postal-code, ticket, subscription and programme
exports into one feature row per patron, then tunes, selects and scores a
gradient-boosted tree model on those rows.  Every step is a DataFrame or
Spark job, so the work is partitioned and shuffled by Spark.

Layout
------
functions   column expressions (text cleanup, name extraction)
operators   DataFrame-to-DataFrame steps (cleaning, taste, profile, features,
            evaluation, modelling)
sources     CSV and JSON readers and writers, the run-partitioned result store
streaming   streaming ingest and the incremental purchase-count table
plans       the jobs that read a folder of tables and compose the operators
"""

__version__ = "0.1.0"
