"""Tessera: telemetry, tabular, graph and text analytics written as Spark DataFrame jobs.

Subpackages:
  sources    readers and writers for the tables and feeds the jobs consume
  functions  column-expression helpers (exact rounding, UTC calendar parts, hash draws)
  operators  reusable DataFrame -> DataFrame building blocks
  plans      the named jobs, each a function of (spark, data_dir)
  streaming  Structured Streaming versions of the telemetry reports
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
