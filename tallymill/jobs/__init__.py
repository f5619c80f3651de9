"""Batch entry points that validate input paths, process the data and publish the output."""
