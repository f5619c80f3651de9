"""Streaming jobs that incrementally update stored tables.

Each takes a streaming DataFrame and a folder, and returns the running query. By default it
processes the available input and stops; with ``every="1 minute"`` it keeps running. Restarting it
on the same folder resumes without losing or duplicating input. Read the results with
``Store(spark, folder).read(TABLE)``.
"""
