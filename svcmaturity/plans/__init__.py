"""Whole jobs: one feed's full refresh and the named jobs over a folder of landing tables."""
