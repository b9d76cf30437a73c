"""Sales-order analytics on Spark.

The package loads delivered sales-order extract files into a stored order table, derives cost,
profit, margin, shipping-delay and calendar fields in exact decimal arithmetic, and answers
business questions about revenue, customers, products, channels, warehouses, shipping, regions
and monthly trends. Every job is a composition of Spark DataFrame operators:

- ``functions``: column expressions (text cleanup, field parsing, exact ratios, calendar labels).
- ``sources``: readers for the order table, the extract lines and delivered CSV files.
- ``operators``: DataFrame -> DataFrame building blocks (validation, first-wins deduplication,
  the enriched view, the reports, distributed ranking, load checks).
- ``plans``: jobs that read a folder of tables and write stored tables (loads, merges,
  restartable per-file loads, incremental summaries, the full report suite).
- ``streaming``: Structured Streaming ingestion of arriving extract files.
"""
