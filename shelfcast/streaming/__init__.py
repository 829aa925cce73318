"""Streaming jobs that update tables incrementally as sales and activity files arrive.

Late data updates its week no matter how late it arrives, so a watermark could never expire state.
Running totals are therefore kept in the output table instead of an unbounded state store, and each
micro-batch is merged into the affected keys exactly once.

Each job takes its raw input streams, a `Shop` for configuration and lookup tables, and its output
table folder. It resumes from that table's previous progress and returns the queries it started.
"""
