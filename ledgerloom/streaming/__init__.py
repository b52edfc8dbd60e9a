"""Structured Streaming runners for the warehouse loads (``foreachBatch``)."""
