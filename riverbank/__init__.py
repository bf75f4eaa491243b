"""riverbank: graph, interaction-stream and fleet I/O analytics on Spark DataFrames.

The library is organised by layer:

* ``riverbank.sources``   – readers that turn raw text (CSV interaction files, edge lists,
  word files, kernel counter dumps) into typed DataFrames, batch or streaming.
* ``riverbank.functions`` – reusable column expressions (strict integer parsing, token
  splitting, snapshot path fields).
* ``riverbank.operators`` – DataFrame-to-DataFrame operators: windowed counts, PageRank
  variants, the shared-word graph, connected components, counter deltas.
* ``riverbank.streaming`` – Structured Streaming sinks and long-running jobs.
* ``riverbank.plans``     – end-to-end queries over a folder of Parquet tables, each a
  function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
