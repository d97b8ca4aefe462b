"""Passages that occur more than once in a corpus, found with a sparse suffix array.

A full suffix array sorts every word position by what follows.  Here each run of ``MIN_WORDS`` words
belongs to a place chosen by content: of the ``WINDOW`` runs of ``SEED_WORDS`` words in it, the one
with the least hash (its *minimiser*).  Equal runs have equal minimisers, so first only the chosen
places are sorted, and text whose minimisers occur nowhere else is left out.

What remains is sorted by its whole first words, over the whole cluster.  Suffixes that agree in
all of them are then neighbours, whatever stands before or after, and no repeated run is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyline.llm.words import Words, slices
from countyline.session import materialize

MIN_WORDS = 50
SEED_WORDS = 8
WINDOW = MIN_WORDS - SEED_WORDS + 1


def minimisers(seeds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per run of ``MIN_WORDS`` words inside one text: its text, first word and minimiser's place.

    ``first`` holds where each text begins in ``seeds``, and places count in ``seeds``.  Of equal
    hashes the leftmost counts.
    """
    if len(seeds) < WINDOW:
        return (np.empty(0, np.int64),) * 3
    least = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW).argmin(axis=1)
    starts = np.arange(len(least))
    text = np.searchsorted(first, starts, side="right") - 1
    inside = starts + WINDOW <= first[text + 1]
    return text[inside], (starts - first[text])[inside], (starts + least)[inside]


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema.replace(" long", "").split(", "))


def _chosen_places(docs: DataFrame) -> DataFrame:
    """Minimisers of all texts; of one that a text has more than twice, the first and last place."""
    schema = "near long, id long, place long"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            seeds, first = Words(batch.column("text")).runs(SEED_WORDS)
            places = np.unique(minimisers(seeds, first)[2])
            text = np.searchsorted(first, places, side="right") - 1
            order = np.lexsort((places, seeds[places], text))
            places, text = places[order], text[order]
            differ = np.ones(len(places) + 1, bool)
            differ[1:-1] = (text[1:] != text[:-1]) | (seeds[places[1:]] != seeds[places[:-1]])
            outer = differ[:-1] | differ[1:]
            places, text = places[outer], text[outer]
            yield _batch(schema, seeds[places].view(np.int64), batch.column("id").take(pa.array(text)), places - first[text])

    return docs.mapInArrow(choose, schema)


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Hashes of the runs of ``min_words`` words whose minimiser is among the text's ``seeds``."""
    schema = "near long, whole long, id long, place long"

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            words = Words(batch.column("text"))
            seeds, first = words.runs(SEED_WORDS)
            text, start, least = minimisers(seeds, first)
            shared = batch.column("seeds")
            owner = np.repeat(np.arange(len(batch)), np.asarray(pa.compute.list_value_length(shared)))
            # A text's number tells its seeds from those of the batch's other texts.
            wanted = np.asarray(shared.flatten()) ^ owner
            runs, begins = words.runs(min_words)
            keep = np.isin(seeds[least].view(np.int64) ^ text, wanted) & (start < np.diff(begins)[text])
            text, start, least = text[keep], start[keep], least[keep]
            yield _batch(schema, seeds[least].view(np.int64), runs[begins[text] + start].view(np.int64), batch.column("id").take(pa.array(text)), start)

    return docs.mapInArrow(hashes, schema)


def _repeated(rows: DataFrame, keys: Sequence[str], parts: int, result: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Rows whose ``keys`` occur at another place, as ``result(keys, id, place, other)`` gives them.

    Ranges are cut by the whole row, so keys that very many texts share spread over tasks.  The
    outermost rows of each range are compared in a last step of two rows per range.  ``other`` is
    the least id with the same keys in the range, apart from the row itself.
    """
    n = len(keys)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, lead = np.empty((n + 2, 0), np.int64), np.empty((2, 0), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            rows = np.concatenate([before, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
            same = (rows[:n, 1:] == rows[:n, :-1]).all(axis=0)
            # The first row with the same keys, which may stand in an earlier batch.
            head = np.maximum.accumulate(np.concatenate([[0], np.where(same, 0, np.arange(1, rows.shape[1]))]))
            leads = rows[n:, head]
            if before.size:
                leads[:, head == 0] = lead
            at = np.flatnonzero(same & (rows[n:, 1:] != rows[n:, :-1]).any(axis=0))
            is_lead = (rows[n:, at] == leads[:, at]).all(axis=0)
            ids = np.concatenate([np.where(is_lead, rows[n, at + 1], leads[0, at]), leads[0, at + 1]])
            yield result(*rows[:, np.concatenate([at, at + 1])], ids)
            before, lead = rows[:, -1:], leads[:, -1:]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first = first or batch.slice(0, 1)
                last = batch.slice(len(batch) - 1)
        if first:
            yield from (first, last)

    order = [*keys, "id", "place"]
    ranges = rows.select(order).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    outer = ranges.mapInArrow(edges, ranges.schema).repartition(1).sortWithinPartitions(*order)
    return ranges.mapInArrow(link, schema).unionByName(outer.mapInArrow(link, schema))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of documents that occur elsewhere: ``id_column``, start_word, end_word, other_id.

    The spans cover every run of ``min_words`` words that also stands at another place, in another
    document or the same one.  Words count from 0, the end not included; A-Z count as a-z.  Spans of
    a document that touch are one.  ``other_id`` is the least id of a document found to hold a part
    of it, which can be the document itself.

    Null, empty and shorter texts have no spans; rows that repeat an id with its text count once,
    with another text as one document of which one text is used; rows without an id and other
    columns are ignored; an empty table gives no rows.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"passages under {MIN_WORDS} words can lie between the chosen positions")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")

    def seeds_of(near, ids, places, others) -> pa.RecordBatch:
        return _batch("id long, seed long", ids, near)

    def spans_of(near, whole, ids, places, others) -> pa.RecordBatch:
        # Runs that follow each other in a text mostly have one minimiser, and so stand close by.
        order = np.lexsort((places, ids))
        ids, places, others = ids[order], places[order], others[order]
        new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + min_words)])[: len(ids)])
        last = np.append(new[1:], len(ids))[: len(new)] - 1
        least = np.minimum.reduceat(others, new) if len(new) else others
        return _batch(spans_schema, ids[new], places[new], places[last] + min_words, least)

    spans_schema = "id long, start_word long, end_word long, other_id long"
    seeds = _repeated(materialize(_chosen_places(docs), "suffixes"), ["near"], parts, seeds_of, "id long, seed long")
    seeds = seeds.groupBy("id").agg(F.collect_set("seed").alias("seeds"))
    texts = docs.join(seeds, "id").dropDuplicates(["id"])
    runs = materialize(_runs(texts, min_words), "suffix-runs")
    spans = _repeated(runs, ["near", "whole"], parts, spans_of, spans_schema)

    in_order = Window.partitionBy("id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("start_word") > reached, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(in_order))
    spans = spans.groupBy("id", "span").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id"))
    return spans.select(F.col("id").alias(id_column), "start_word", "end_word", "other_id")
