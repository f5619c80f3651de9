"""Tests for the tallymill library."""
