"""Each stage of the corpus pipeline, and all of them in a row, on small made-up documents."""

import random

import pytest

import corpus_pipeline
from countyline.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "How many loaves does the old baker sell on a day when half of the village is away at the fair?"


def prose(seed: int, n_lines: int = 12) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join(f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.randrange(10**5)}" for _ in range(8)) + "." for _ in range(n_lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Clean documents 0 to 9, then one of each odd kind, and a benchmark."""
    out = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i) for i in range(10)}
    texts |= {10: texts[3], 11: texts[4] + " And more.", 12: texts[0][:300] + " " + QUESTION + "\n" + prose(12), 13: None, 14: "", 15: "Too short."}
    rows = [(i, t, None if i == 5 else "en", None if i == 6 else f"source_{i % 3}", None) for i, t in texts.items()]
    rows += [rows[2], (None, prose(99), "en", "source_1", 7)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(0, QUESTION), (1, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def ids(docs) -> list:
    return sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: -1 if i is None else i)


def test_stages_keep_clean_documents_and_drop_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    # What each stage leaves; the repeated row of document 2 and the one without an id included.
    left = [
        [None, 0, 1, 2, 2, *range(3, 13)],
        [None, 0, 1, 2, 2, *range(3, 10), 12],
        [None, 0, 1, 2, 2, *range(3, 10)],
    ]
    for (name, stage), want in zip(corpus_pipeline.STAGES, left, strict=False):
        docs = materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        assert ids(docs) == want, name
    mixed = materialize(corpus_pipeline.source_mixture(spark, docs, folder), "stage")
    assert mixed.columns == columns and 0 < mixed.count() and set(ids(mixed)) <= set(left[-1])
    written = corpus_pipeline.token_ids(spark, mixed, folder)
    assert ids(written) == ids(mixed)


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
