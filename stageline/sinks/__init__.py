"""sinks of the staging library."""
