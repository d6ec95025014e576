"""Video engagement analytics on Apache Spark.

``functions``  column expressions for timestamp parsing, JSON parsing and date arithmetic
``operators``  DataFrame transformations: the star schema, its data quality checks and reports
``models``     iterative algorithms and machine learning: graphs, effect estimation, predictions
``sources``    the video service, the raw zone, stored tables and published releases
``plans``      batch jobs that combine sources and operators
``streaming``  incremental versions of those jobs using Structured Streaming
``queries``    built-in ``(spark, data_dir)`` entry points over a directory of Parquet tables
"""

__version__ = "0.1.0"
