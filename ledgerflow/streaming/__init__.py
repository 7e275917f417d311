"""Continuous variants of the bronze load and the customer dimension, on
Structured Streaming.  The stream's checkpoint replaces the saved cursor: a
restarted query resumes after the last committed micro-batch and rereads
nothing."""

from ledgerflow.streaming.ingest import latest_customer_stream, line_ingest_stream

__all__ = ["latest_customer_stream", "line_ingest_stream"]
