"""Sinks: partitioned file archives, their upkeep, and the topic."""
