"""Parquet tables written by jobs and read by reports."""
