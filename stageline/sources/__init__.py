"""sources of the staging library."""
