"""Chats as training text, with the spans that count towards the loss.

Each turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Control strings inside texts can't end a turn: every ``<|`` gets a backslash between its two
characters, and one that has backslashes there already gets one more, so that reading takes back
exactly what writing added.

A batch of turns is put together without a loop over turns: the lengths of all segments give
their offsets in one preallocated buffer, into which headers and texts are scattered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyline.llm.words import slices, text_bytes

START, END = b"<|im_start|>", b"<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chats of turns ``first[i]`` to ``first[i + 1]``, and where each turn's text starts and ends
    in its chat, in bytes of UTF-8."""
    roles, role_at = text_bytes(_escape_role(roles))
    texts, text_at = text_bytes(escape(texts))
    role_n, text_n = np.diff(role_at), np.diff(text_at)
    turn_at = np.concatenate([[0], np.cumsum(len(START) + role_n + 1 + text_n + len(END))])
    out = np.empty(turn_at[-1], np.uint8)
    role_to = turn_at[:-1] + len(START)
    text_to = role_to + role_n + 1
    out[turn_at[:-1, None] + np.arange(len(START))] = np.frombuffer(START, np.uint8)
    out[np.arange(len(roles)) + np.repeat(role_to - role_at[:-1], role_n)] = roles
    out[text_to - 1] = ord("\n")
    out[np.arange(len(texts)) + np.repeat(text_to - text_at[:-1], text_n)] = texts
    out[(text_to + text_n)[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    starts = turn_at[first]
    chats = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out))
    own = np.repeat(starts[:-1], np.diff(first))
    return chats, text_to - own, text_to + text_n - own


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per chat of (conv_id, turn, role, text): conv_id, chat, loss_spans.

    ``loss_spans`` holds start and end of each assistant text, in bytes of the chat's UTF-8.  Turns
    stand by ``turn``, equal ones by role and text, nulls first; repeated rows stay.  A null role or
    text counts as empty, turns without conv_id form one chat, other columns are ignored, and an
    empty table gives no chats.  A chat is one value, so its turns have to fit into a task.
    """

    def chats_of(turns: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
        roles = pc.fill_null(turns.column("role"), "")
        chats, start, end = assemble(roles, turns.column("text"), first)
        trained = np.asarray(pc.equal(roles, TRAINED_ROLE))
        spans = np.stack([start, end], axis=1)[trained].ravel()
        at = 2 * np.concatenate([[0], np.cumsum(trained)])[first]
        spans = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(spans, pa.int64()))
        return pa.RecordBatch.from_arrays([turns.column("conv_id").take(pa.array(first[:-1])), chats.cast(pa.string()), spans], ["conv_id", "chat", "loss_spans"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in (s for b in batches for s in slices(b, "text")):
            if not len(batch):
                continue
            ids = batch.column("conv_id")
            new = np.flatnonzero(np.asarray(pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), False)) | np.asarray(pc.xor(ids[1:].is_null(), ids[:-1].is_null()))) + 1
            if waiting and waiting[-1].column("conv_id")[-1].as_py() != ids[0].as_py():
                new = np.concatenate([[0], new])
            if not len(new):
                waiting.append(batch)
                continue
            # The last chat of a batch may go on in the next one.
            yield from whole(waiting + [batch.slice(0, new[-1])])
            waiting = [batch.slice(new[-1])]
        yield from whole(waiting)

    def whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p for p in parts if len(p)]
        if parts:
            turns = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            ids = turns.column("conv_id")
            codes = np.asarray(ids.dictionary_encode(null_encoding="encode").indices)
            first = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]])
            yield chats_of(turns, first)

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(build, "conv_id long, chat string, loss_spans array<long>")


def read_chat(chat: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted chat."""
    turns = chat.split(START.decode())[1:]
    cut = (t.removesuffix(END.decode()).split("\n", 1) for t in turns)
    return [(_unescape_role(role), unescape(text)) for role, text in cut]


def summarize_chats(chats: DataFrame) -> DataFrame:
    """Digests of what formatted chats hold, for comparing them with their source.

    Per chat: n_turns; turns_sha256 over role, line feed, text, line feed of every turn; loss_chars
    and loss_sha256 of the text in the loss spans; formatted_chars.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, chat, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_chat(chat)
                data = chat.encode()
                loss = "".join(unescape(data[a:b].decode()) for a, b in zip(spans[::2], spans[1::2], strict=True))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(chat)))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chats.select("conv_id", "chat", "loss_spans").mapInArrow(digest, schema)
