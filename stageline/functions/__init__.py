"""functions of the staging library."""
