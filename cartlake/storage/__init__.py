"""Storage layer: datasets, the lake, the quarantine and scratch tables.

Stored data is replaced only through Spark's overwrite modes, and only in datasets created by this package. The package
never deletes anything directly except scratch directories it created in the same run.
"""
