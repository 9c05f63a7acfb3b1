"""Tests with hand-calculated expected results, covering nulls, duplicates and boundary values."""
