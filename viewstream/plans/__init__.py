"""Runnable jobs: each takes a session and the folder holding the input
tables, and returns its result as a DataFrame. Jobs that write files do so
under a new folder of the shared checkpoint root and return what they wrote,
read back."""
