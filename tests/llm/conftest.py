"""Threshold overrides for the corpus operator tests."""

import pytest


@pytest.fixture
def tiny_limits(tiny_limits, monkeypatch):
    """Extend the shared fixture so salted joins treat a key with three rows as a hot key."""
    monkeypatch.setattr("tallymill.llm.texts._FEWEST_SHARE_ROWS", 2)
