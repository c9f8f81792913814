"""The shop's jobs and reports, built from ``operators`` and ``sources``.

Each public job takes ``(spark, source_dir, ...)``, where ``source_dir`` holds
the landed tables, and returns a DataFrame.  Reference SQL that states what a
job returns, in DuckDB's dialect over views named after the landed tables,
sits beside the job as an upper-case ``*_SQL`` constant.
"""
