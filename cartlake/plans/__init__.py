"""Batch jobs that populate and maintain a lake: loads, merges, replays and maintenance."""
