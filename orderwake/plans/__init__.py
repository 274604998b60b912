"""Batch analyses and jobs over the order, courier and route logs, implemented as DataFrame transformations."""
