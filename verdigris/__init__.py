"""Spark-native jobs for text classification, topic discovery, electricity
series and carbon footprints.

Subpackages:

* ``sources``   – readers and writers (tables, saved API pages, feeds,
  spreadsheet exports, text reports).
* ``functions`` – Column -> Column building blocks (text cleaning,
  answer validation, emission formulas, number formatting).
* ``operators`` – DataFrame -> DataFrame operators (term statistics,
  TF-IDF, hash splits, correlations, densities, k-means helpers, upserts).
* ``plans``     – end-to-end jobs over the input tables, one function per
  query, each taking ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming versions of the jobs that consume
  arriving rows and resume from checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
