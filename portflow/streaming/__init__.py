"""Incremental (Structured Streaming) builds of the fact tables and running totals."""
