"""Lodestar: event, document and retail analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions (time parsing, text normalisation, money).
* ``sources`` - readers and writers: Parquet tables, JSON Lines, Markdown folders,
  CSV seeds and versioned table folders.
* ``operators`` - DataFrame-to-DataFrame transformations (metrics, search index,
  warehouse models, incremental merges, history, data checks).
* ``plans`` - end-to-end jobs that read a table folder, run operators and write
  their outputs.
* ``streaming`` - Structured Streaming versions of the event and order jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
