"""Named jobs over a folder of text tables: documents, benchmark, pages and conversations.

Each takes ``(spark, tables_dir)`` and returns a DataFrame.  Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyline.llm import chats, decontaminate, jaccard_join, line_quality, mixture, prefix_trie, repeated_passages, shards, token_counts, token_files, url_rules, warc, whitening
from countyline.session import fresh_path, materialize
from countyline.sources.tables import read_table

# The tokenizer of the training set.
OUTPUT_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2
TOKEN_LIMIT = 2048
SHARDS = 40

# Shares of the training set by kind of source, then by language.
SOURCE_KINDS = {"web": range(0, 10), "reference": range(10, 15), "forum": range(15, 20)}
WEIGHTS = {
    "domain": {"web": 0.5, "reference": 0.3, "forum": 0.15, "other": 0.05},
    "lang": {"en": 0.6, "de": 0.15, "es": 0.15, "fr": 0.1},
}
# For languages without a share, a null one included.
UNNAMED_WEIGHT = 0.01

URL_RULES = [
    url_rules.site_rule("org", "/", "allow"),
    url_rules.site_rule("example.org", "/es/", "block"),
    url_rules.site_rule("example.org", "/en/1", "block"),
    url_rules.site_rule("com", "/fr/", "allow"),
    url_rules.site_rule("com", "/de/", "block"),
    # Hosts that sell rather than tell; they only decide where no site rule fits.
    *[url_rules.Rule(f"*{word}*/**", "block", None, 0) for word in ("spam", "casino", "cheap-pills", "viagra", "payday", "porn", "xxx", "replica-watch")],
    *[url_rules.Rule(f"*{word}*", "block", None, 0) for word in ("spam", "casino", "cheap-pills", "viagra", "payday", "porn", "xxx", "replica-watch")],
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also one with other numbers, names or units."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, as word spans."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def source_domain() -> Column:
    number = F.regexp_extract("source", r"(\d+)$", 1)
    out = F.lit("other")
    for kind, numbers in SOURCE_KINDS.items():
        out = F.when(number.isin([str(n) for n in numbers]), F.lit(kind)).otherwise(out)
    return out


def mixed_documents(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Documents chosen by the target weights in tokens, each with how often it is used.

    ``row`` holds the named columns of ``docs`` and n_tokens.
    """
    counted = token_files.add_token_counts(docs, tokenizer_file(OUTPUT_TOKENIZER))
    counted = materialize(counted.select(*columns, "n_tokens"), "counted-documents")
    levels = {"domain": source_domain(), "lang": F.col("lang"), "source": F.col("source")}
    return mixture.mix_sources(counted, levels, F.col("n_tokens"), WEIGHTS, seed=7, unnamed_weight=UNNAMED_WEIGHT)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per chosen document: its place in the source tree and the number of epochs it is used in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    out = mixed_documents(docs, ["doc_id", "lang", "source"])
    return out.select("row.doc_id", "domain", "lang", "source", "copies")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write the token ids of all documents to binary files and list what the files hold."""
    spark = docs.sparkSession
    folder = fresh_path(spark, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_file(OUTPUT_TOKENIZER), END_OF_TEXT)
    return token_files.read_token_files(spark, folder, with_ids=False).drop("ids")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in binary files; per document its place, length and checksum."""
    return encode_documents(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, from line rules."""
    return line_quality.judge_quality(read_table(spark, folder, "documents")).drop("clean_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return jaccard_join.link_groups(read_table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format chats as training text and report what the text and its loss spans hold."""
    return chats.summarize_chats(chats.format_chats(turns))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its site and by words in its host name."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC files and read back: payload size, digest and what each refers to."""
    archives = fresh_path(spark, "archives")
    warc.write_captures(read_table(spark, folder, "pages"), archives)
    captures = warc.assemble_captures(warc.read_records(spark, archives, with_blocks=False))
    about = F.from_json(F.col("metadata.block").cast("string"), "page_id long, refers_to long")
    return captures.select(
        about["page_id"].alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        about["refers_to"].alias("refers_to"),
        "response.url",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which are over the context length."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to shards of nearly equal bytes; per document its place, as read back.

    ``slot`` is the document's place in its shard, ``virtual_slot`` the hash slot that led to it.
    Shards follow sizes, not ids alone, so there is no ``grown_shard`` to foresee.
    """
    root = fresh_path(spark, "shards")
    shards.write_shards(read_table(spark, folder, "documents"), root, SHARDS)
    text = F.col("record.text")
    return shards.read_shards(spark, root).select(
        "record.doc_id",
        shards.record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Prefixes that conversations share, once their openings are borrowed within blocks of 20.

    Every conversation takes up to three opening turns from the first one of its block.
    """
    conv_id = F.col("conv_id")
    heads = prefix_trie.Heads(source=conv_id - conv_id % 20, length=F.crc32(conv_id.cast("string").cast("binary")) % 4, longest=3)
    return prefix_trie.prefix_trie(read_table(spark, folder, "conversations"), heads)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))
