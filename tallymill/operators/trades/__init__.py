"""Operators for tick data.

Ticks follow ``sources.ticks.TICK_SCHEMA``; ``timestamp`` is in microseconds since the Unix
epoch. Unless an operator states otherwise, ``pair``, ``trade_id`` and ``timestamp`` are
non-null, and rows with the same pair and trade id are duplicates. "Trade order" means sorted
by timestamp, then trade id. Output times are UTC timestamps without a time zone (``TIMESTAMP_NTZ``).
"""
