"""strata: everyday data-science jobs (cleaning, SQL-style analysis, statistics,
signals, text, models, recommenders and sensor streams) expressed as Spark
DataFrame plans.

Layout:
    strata.sources    readers and writers (parquet tables, delimited text, JSON lines, JDBC)
    strata.functions  column expressions (hash splits, timestamp parsing, text rules, p-values)
    strata.operators  reusable DataFrame -> DataFrame operators
    strata.plans      the domain jobs, each a function of (spark, data_dir)
    strata.streaming  Structured Streaming jobs that share their logic with batch
"""

__version__ = "0.1.0"
