"""streaming of the staging library."""
