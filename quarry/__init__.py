"""quarry: Spark jobs that turn captured procurement data into typed tables.

Inputs are tables of raw captures (RPC request/response dumps, browser
traffic, rendered page text, PDF download attempts, object-store listings);
outputs are typed, deduplicated and audited DataFrames.  Every job is a lazy
DataFrame plan built from Spark SQL built-in expressions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
