"""Cut short pieces of text as a tokenizer does, and remember what each part encodes to.

The tokenizers library spends most of its time on calls and on text it has seen before.  Pieces
whose characters are all plain Latin are cut here by the tokenizer's own pattern and only their
parts go to the model; ``None`` sends a piece with any other character, or with a special token,
to the library as a whole.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable

import regex
from pyspark import Broadcast
from tokenizers import Tokenizer

LAST_LATIN = "ɏ"
# Pattern that byte-level tokenizers use when their definition names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> str:
    """The character of each byte: visible Latin-1 bytes stand for themselves, the rest from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


BYTE_CHARACTERS = _byte_characters()


class Memory(dict):
    """Results of a function, kept for short keys and forgotten all at once when there are many."""

    def __init__(self, make: Callable, most: int = 400_000, longest: int = 64):
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, key: str):
        value = self.make(key)
        if len(key) <= self.longest:
            self[key] = value
            if len(self) > self.most:
                self.clear()
        return value


class PreTokens:
    def __init__(self, tokenizer: Tokenizer):
        definition = json.loads(tokenizer.to_str())
        self.special = [t["content"] for t in definition["added_tokens"]]
        # What all special tokens begin with: most pieces don't hold it.
        self.mark = os.path.commonprefix(self.special) if self.special else "\0"
        cutter = definition["pre_tokenizer"] or {}
        steps = cutter.get("pretokenizers", [cutter])
        normal = [s["type"] for s in (definition["normalizer"] or {}).get("normalizers", [])]
        self.lower = normal == ["NFC", "Replace", "Lowercase"]
        pattern = None
        if [s.get("type") for s in steps] == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and definition["normalizer"] is None:
            pattern = BYTE_LEVEL_PATTERN
        elif [s.get("type") for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and self.lower:
            pattern = steps[0]["pattern"].get("Regex")
        self.cut = pattern and regex.compile(pattern).findall

    def of(self, piece: str) -> list[str] | None:
        if not self.cut or not piece or not piece.isascii() and max(piece) > LAST_LATIN:
            return None
        text = piece.lower() if self.lower else piece
        if (text[1:] if text[0] == " " else text).isalpha():
            return [text]
        if self.mark in piece and any(s in piece for s in self.special):
            return None
        return self.cut(text)


def byte_level(text: str) -> str:
    """A text as byte-level vocabularies write it."""
    return codecs.charmap_decode(text.encode(), "strict", BYTE_CHARACTERS)[0]


def once_per_worker(shared: Broadcast, make: Callable):
    """What ``make`` builds from the broadcast ``{"definition": ...}``, built by a worker's first task.

    A Python worker keeps its copy of a broadcast from task to task, and with it the words that the
    tasks before have encoded.  A new worker starts anew and gets the same results.
    """
    own = shared.value
    if "made" not in own:
        own["made"] = make(own["definition"])
    return own["made"]
