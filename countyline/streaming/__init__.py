"""Structured Streaming versions of the ingest and of the live tables.

Every query reads landed feed rows as a stream (``landed_stream``), processes each
micro-batch with ``foreachBatch`` and writes only idempotent results: a batch's output goes
to a folder named by its batch id, or replaces exactly the date or month folders it touches
with values that do not depend on how often the batch ran.  With the checkpoint in a shared
folder, a restart replays the unfinished batch and neither loses nor repeats a row.
"""
