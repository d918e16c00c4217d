"""Keyword search over sales. A table of requests is processed in a single job by joining on date and token."""
