"""Readers and writers: landed tables, landed CSV, the partitioned lake, star exports and
warehouse tables."""
