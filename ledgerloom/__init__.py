"""ledgerloom: an incremental restaurant-ordering warehouse built on Spark DataFrames.

Raw exports (user, restaurant and order documents; the bonus-system outbox, users and
ranks) are landed into a staging layer, modelled into dimensions (including type-2
history) and sales facts, and rolled up into a daily merchant settlement mart.  Every
operator is a function from DataFrames to DataFrames, so the same code runs as a batch
job, as a sequence of cursor-driven incremental runs, or inside Structured Streaming
``foreachBatch`` micro-batches.
"""

__version__ = "0.1.0"
