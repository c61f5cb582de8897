"""Scans of the landed inputs: API responses, files and workbooks."""
