"""Structured Streaming jobs for the live feed and the change log.

Results are independent of file processing order, redeliveries and restarts.
"""
