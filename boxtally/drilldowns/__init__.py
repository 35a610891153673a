"""Intermediate results between the sources and the dashboard tiles, for tracing how a value was computed."""
