"""Test data and row-by-row reference implementations of the library's rules."""
