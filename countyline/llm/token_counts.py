"""Exact token counts of whole texts, without merging words that are one token anyway.

A BPE vocabulary holds many whole words.  ``whole_tokens`` proves once, by asking the model,
which vocabulary strings come back as a single token when they stand alone.  A text is then cut
into the tokenizer's own pre-tokens; those in the proven set count one each, and only the rest go
through the merges.  Counts equal the tokenizers library's for every text.

This needs a tokenizer that drops white space before it merges, so that text between two spaces
is encoded on its own; ``count_tokens`` refuses others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from countyline.llm.pretokens import Memory, PreTokens, byte_level


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens that the model encodes as exactly one token."""
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = (v[: len(v) - len(suffix)] for v in tokenizer.get_vocab() if v.endswith(suffix) and v not in special)
    return frozenset(w for w in words if w and len(tokenizer.model.tokenize(w)) == 1)


class TokenCosts:
    """Counts tokens; what stands between two spaces is counted once and remembered."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.pre_tokens = PreTokens(self.tokenizer)
        model = self.tokenizer.model
        self.words = Memory(lambda w: 1 if (b := byte_level(w)) in whole else len(model.tokenize(b)))
        self.pieces = Memory(self._cost)

    def _cost(self, piece: str) -> int:
        words = self.pre_tokens.of(piece)
        if words is None:
            return len(self.tokenizer.encode(piece, add_special_tokens=False)) if piece else 0
        return sum(map(self.words.__getitem__, words))

    def of(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, text.split(" ")))


def drops_spaces(tokenizer: Tokenizer) -> bool:
    """Whether a space always ends a pre-token and belongs to none."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    cut = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(" a  b. c "))
    return [w for w, _ in cut] == ["a", "b", ".", "c"]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each text: ``id_column``, n_bytes, n_tokens, over_limit.

    Special tokens are not added; their strings inside a text count as the library counts them.
    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows each give a row, an empty
    table gives none, a null id stays null, and other columns are ignored.  ``over_limit`` tells
    whether there are more than ``limit`` tokens.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if not drops_spaces(tokenizer):
        raise ValueError(f"{tokenizer_file}: texts can't be cut at spaces for this tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = None
        for batch in batches:
            costs = costs or TokenCosts(*shared.value)
            texts = batch.column(1)
            n_bytes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            tokens = [costs.of(t.as_py() or "") for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())], names)

    names = [id_column, "n_bytes", "n_tokens", "over_limit"]
    ids = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(count, f"`{id_column}` {ids}, n_bytes long, n_tokens long, over_limit boolean")
