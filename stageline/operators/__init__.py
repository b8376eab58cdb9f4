"""operators of the staging library."""
