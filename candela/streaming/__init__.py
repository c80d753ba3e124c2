"""Structured Streaming jobs over landed feed files.

The landed feed is read with Spark's file stream source; each micro-batch is
merged into the stored current-bar table and the derived tables are updated
for the tickers it touched. Progress lives in the stream's checkpoint, and
each micro-batch's update is named by its batch id, so a restart neither loses
nor repeats a delivery: a replayed batch is recognised and skipped.
"""
