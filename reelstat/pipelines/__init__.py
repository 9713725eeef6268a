"""Whole jobs, their typed configuration, and incremental loaders."""
