"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with the columns of
``documents``; the last one lists what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyline.llm import decontaminate, jaccard_join, jobs, line_quality
from countyline.session import materialize
from countyline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut failing lines out of every text, and drop documents that the quality rules reject."""
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    judged = line_quality.judge_quality(rows, id_column="row")
    # A filter would be moved below the measures and repeat all of their expressions.
    kept = judged.select(F.explode(F.when(F.col("kept"), F.array(F.struct("row", "clean_text")))).alias("doc"))
    return kept.select("doc.row.doc_id", F.col("doc.clean_text").alias("text"), "doc.row.lang", "doc.row.source", F.length("doc.clean_text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    others = jaccard_join.link_groups(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents by the target weights; one that is used in several epochs has a row for each."""
    chosen = jobs.mixed_documents(docs, docs.columns)
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to binary files and list them as read back."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources to target weights", source_mixture),
    ("token-ID output", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
