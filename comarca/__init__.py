"""comarca: distribution-sales ETL and reporting on Apache Spark.

The library reads raw exports of a distribution-sales platform (invoice lines,
stock ledger, supplier portal reports, presale orders and master sheets),
cleans and merges them into a sales star schema, computes a perpetual
weighted-average inventory cost, and answers parameterised reports.

Layout
------
``functions``  Column expressions: code and text cleaning, locale numbers, dates.
``operators``  DataFrame -> DataFrame building blocks: de-duplication, merge
               policies, ordered folds, quality profiles, stock and cost.
``sources``    Table readers with declared schemas, file-level readers and sinks.
``plans``      Jobs and reports built from the operators; each report is a
               function ``name(spark, base_dir, ...)`` that reads the tables it
               needs and returns the result DataFrame; ``plans.jobs`` publishes.
``streaming``  Structured Streaming variants of the loaders.
"""

__all__ = ["session"]
