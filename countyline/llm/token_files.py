"""Token ids in binary files that give any single token without decoding a block.

Ids are cut into 8-bit chunks, lowest first.  Level 0 holds the lowest chunk of every token; a
bitmap beside it says which ids go on, and the next level holds only the chunks of those.  A
directory of bit counts, one per 512 bits, turns a token's place on one level into its place on
the next with one look-up and one short count.  Frequent tokens have low ids, so most take about
a byte.

A file holds documents in ascending order of their ids:

    magic "TOKL", levels u32, documents u64, tokens u64
    document ids i64 each, then each document's first token u64 with the end added
    per level: chunks u64, bytes; bitmap, padded to 64 bytes; counts u64 each

All numbers are little-endian.  A missing document id is kept as the least 64-bit number.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from countyline.llm.files import list_files, make_folder, open_file, write_file, write_id
from countyline.llm.pretokens import Memory, PreTokens, byte_level, once_per_worker
from countyline.session import materialize

MAGIC = b"TOKL"
HEAD = "<4sIQQ"
BLOCK_BITS = 512
FILE_TOKENS = 4 << 20
NO_ID = -(2**63)
# Words whose ids a worker remembers, about 200 bytes each.
WORDS = 1_000_000

_BEFORE_WORD = re.compile(r"(?<=\S) ")


class _Irregular(Exception):
    """A piece that does not end where a pre-token ends."""


class PieceIds:
    """Encodes texts to ids as bytes, little-endian 32-bit each.

    Byte-level tokenizers cut a text before every space that follows a visible character, so the
    text from there to the next such space is encoded on its own and its ids can be reused.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.pre_tokens = PreTokens(self.tokenizer)
        model = self.tokenizer.model
        self.words = Memory(lambda w: b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(byte_level(w))]), most=WORDS)
        self.pieces = Memory(self._after_space)

    def _after_space(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise _Irregular
        return self.encode(" " + piece)

    def encode(self, text: str) -> bytes:
        words = self.pre_tokens.of(text)
        if words is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.words[words[0]] if len(words) == 1 else b"".join(map(self.words.__getitem__, words))

    def of(self, text: str) -> bytes:
        first, *pieces = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.encode(first) + b"".join(map(self.pieces.__getitem__, pieces))
            except _Irregular:
                pass
        first, *pieces = _BEFORE_WORD.split(text)
        last = pieces.pop() if pieces else None
        ids = self.encode(first) + b"".join(map(self.pieces.__getitem__, pieces))
        return ids if last is None else ids + self.encode(" " + last)


def pack(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """The parts of one file, in order."""
    levels = []
    while True:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK_BITS // 8), np.uint8)])
        counts = np.bitwise_count(bits).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint64)
        before = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
        levels.append((struct.pack("<Q", len(ids)), (ids & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), before.tobytes()))
        if not more.any():
            break
        ids = ids[more] >> 8
    yield struct.pack(HEAD, MAGIC, len(levels), len(doc_ids), int(starts[-1]))
    yield doc_ids.astype("<i8").tobytes()
    yield starts.astype("<u8").tobytes()
    for level in levels:
        yield from level


class TokenFile:
    """One file of tokens, from its bytes."""

    def __init__(self, data):
        magic, n_levels, n_docs, self.n_tokens = struct.unpack_from(HEAD, data, 0)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(HEAD)
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        at += 8 * n_docs
        self.starts = np.frombuffer(data, "<u8", n_docs + 1, at).astype(np.int64)
        at += 8 * (n_docs + 1)
        self.levels = []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<Q", data, at)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            blocks = -(-n // BLOCK_BITS)
            at += 8 + n
            bits = np.frombuffer(data, np.uint8, blocks * (BLOCK_BITS // 8), at)
            at += len(bits)
            before = np.frombuffer(data, "<u8", blocks + 1, at)
            at += 8 * (blocks + 1)
            self.levels.append((chunks, bits, before))

    def token(self, i: int) -> int:
        """The id of the file's token ``i``; reads a few bytes on each level."""
        out = 0
        for depth, (chunks, bits, before) in enumerate(self.levels):
            out |= int(chunks[i]) << 8 * depth
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK_BITS
            head = int.from_bytes(bits[block * (BLOCK_BITS // 8) : (i >> 3) + 1].tobytes(), "little")
            i = int(before[block]) + (head & ((1 << i % BLOCK_BITS) - 1)).bit_count()
        return out

    def tokens(self) -> np.ndarray:
        """All ids of the file."""
        out = np.zeros(self.n_tokens, np.uint32)
        at = np.arange(self.n_tokens)
        for depth, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * depth)
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)]
        return out


def add_token_counts(docs: DataFrame, tokenizer_file: str, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add how many ids ``write_token_files`` gives each text, without the end; 0 for a null text."""
    definition = docs.sparkSession.sparkContext.broadcast({"definition": Tokenizer.from_file(tokenizer_file).to_str()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = once_per_worker(definition, PieceIds)
        for batch in batches:
            tokens = [len(pieces.of(t.as_py() or "")) // 4 for t in batch.column(text_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], [*batch.schema.names, name])

    return docs.mapInArrow(count, type(docs.schema)([*docs.schema.fields]).add(name, LongType()))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and write the ids, ``end_id`` after each, to files in ``folder``.

    Documents lie in ascending order of ``id_column`` over the files in order of their names; a
    null id comes first.  A null text counts as empty and gets the end id alone.  Repeated ids
    stay repeated, in order of their texts; other columns are ignored; an empty table writes no
    file.  Another write to the same folder adds its documents after those that are there.  Returns
    one row per file: file, n_docs, n_tokens.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast({"definition": Tokenizer.from_file(tokenizer_file).to_str()})
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    make_folder(spark, folder)
    end, own_id = np.array([end_id], "<u4").tobytes(), write_id()
    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, n_files = once_per_worker(definition, PieceIds), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal n_files, waiting
            starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
            name = f"{folder}/tokens-{own_id}-{part:06d}-{n_files:06d}.tokl"
            parts_of_file = pack(np.array(doc_ids, np.int64), starts, np.frombuffer(b"".join(ids), "<u4"))
            write_file(name, lambda out: [out.write(x) for x in parts_of_file])
            row = pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(ids)], "n_tokens": [int(starts[-1])]})
            doc_ids.clear()
            ids.clear()
            n_files, waiting = n_files + 1, 0
            return row

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                own = (pieces.of(t) if (t := text.as_py()) else b"") + end
                if ids and waiting + len(own) // 4 > FILE_TOKENS:
                    yield flush()
                doc_ids.append(doc_id.as_py() if doc_id.is_valid else NO_ID)
                ids.append(own)
                waiting += len(own) // 4
        if ids:
            yield flush()

    files = ordered.mapInArrow(write, "file string, n_docs long, n_tokens long")
    return materialize(files, "written-token-files")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of all files in ``folder``: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` is the number of tokens before the document over all files, ``ids_crc32`` the CRC-32
    of its ids as little-endian unsigned 32-bit numbers, and ``ids`` those bytes, null where only the
    digests are wanted.
    """

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for path in batch.column("path").to_pylist():
                with open_file(path) as f:
                    counts.append(struct.unpack(HEAD, f.read(struct.calcsize(HEAD)))[3])
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(counts, pa.int64())], ["path", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with open_file(path) as f:
                    file = TokenFile(f.read())
                data = file.tokens().astype("<u4").tobytes()
                own = [data[4 * a : 4 * b] for a, b in zip(file.starts[:-1], file.starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                        pa.array(file.starts[:-1] + before),
                        pa.array(np.diff(file.starts)),
                        pa.array([zlib.crc32(x) for x in own], pa.int64()),
                        pa.array(own if with_ids else [None] * len(own), pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    files = list_files(spark, folder, "*.tokl").select("path").mapInArrow(heads, "path string, n long")
    # One row per file: the only step that sees them all together.
    before = F.coalesce(F.sum("n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("before")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
