"""Whole jobs composed from operators, and named jobs that read landed tables from a folder.

A named job is a function ``(spark, folder) -> DataFrame``; ``folder`` holds the landed tables
(``case_feed``, ``feed_deliveries``, ``state_areas``) as Parquet.
"""
