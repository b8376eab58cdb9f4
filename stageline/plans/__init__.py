"""plans of the staging library."""
