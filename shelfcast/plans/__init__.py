"""Forecast pipelines that compose operators into tables, and the jobs that write them."""
