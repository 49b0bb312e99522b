"""starmart: batch and streaming review analytics on Spark.

The package turns landed JSON Lines files, HTML index pages and shop database
extracts into analysis-ready tables: a review star schema (user, business and
date dimensions around a review fact), sales reports, link manifests and a set
of review, sales and data-quality reports.  Every operator is a DataFrame or
Column transformation, so Catalyst plans and Spark's executors run the work.

Layout:
    functions/  Column expressions (strict JSON fields, truthiness, calendar parts, HTML cells)
    sources/    Readers and writers (table folders, landed files, gzip JSON Lines, JDBC, Parquet)
    operators/  Reusable DataFrame operators (normalisation, surrogate keys, sketches, graphs)
    plans/      Reports and loads composed from the operators
    streaming/  Structured Streaming jobs over the landing stream and the order stream
    jobs        One function per report, (spark, tables_dir) -> DataFrame
"""

__version__ = "0.1.0"
