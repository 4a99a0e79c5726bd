"""Structured Streaming jobs over the page-view topic."""
