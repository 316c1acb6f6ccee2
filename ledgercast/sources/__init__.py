"""Data sources and sinks. All paths are passed as arguments, and nothing in this package deletes files."""
