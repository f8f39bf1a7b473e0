"""takedown: head-to-head match-history analytics on Apache Spark.

The package turns stored results-site pages into clean match tables and
computes point-in-time form, opponent-strength and head-to-head features for
every match, using only results from earlier days.  Every operator is a
DataFrame-to-DataFrame transformation that Catalyst plans and Spark runs
across the cluster.

Layout:

* ``takedown.sources``   - table reads with declared schemas, stored pages,
  HTML extraction and CSV import/export.
* ``takedown.functions`` - column expressions (name, school, key and date
  cleaning).
* ``takedown.operators`` - table operators (catalog, extraction, cleaning,
  preparation, own-history windows, as-of opponent ratings, schedule
  strength).
* ``takedown.plans``     - composed jobs (match table, feature table,
  reports, upserts, outcome model).
* ``takedown.streaming`` - Structured Streaming versions of the incremental
  jobs.
* ``takedown.jobs``      - one ``(spark, tables_dir)`` entry point per job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
