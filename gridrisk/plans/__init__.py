"""Whole jobs, each taking ``(spark, root)`` with ``root`` the folder of input tables."""
