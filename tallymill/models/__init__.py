"""Models fitted to tick or text data. All passes over the data are Spark aggregations."""
