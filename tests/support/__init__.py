"""Shared test utilities: synthetic tables, naive reference implementations and result comparison helpers."""
