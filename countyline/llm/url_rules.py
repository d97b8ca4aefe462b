"""Judge URLs by many wildcard rules at once.

All patterns run side by side as bits of a few 64-bit words (the Shift-And method): bit i of a
pattern is set while its first i characters fit the URL read so far.  One step per character
shifts all bits, keeps those whose next character fits, and keeps those that stand at a wildcard.
A batch of URLs takes each step together.

In a pattern ``*`` stands for any characters but ``/``, and ``**`` for any characters at all.
Patterns are matched against ``.host/path``: with the leading dot, ``*.example.org/**`` fits
example.org and its subdomains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyline.llm.words import slices, text_bytes

# With fewer URLs than this still unread, whole numbers of Python beat numpy's cost per step.
FEW = 16


@dataclass(frozen=True)
class Rule:
    """``pattern`` with its verdict; ``name`` is what results call it.

    Of the rules that fit a URL, the one with the highest rank decides, then the first given.
    """

    pattern: str
    verdict: str
    name: str | None
    rank: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and all paths that start with ``path``."""
    return Rule(f"*.{host}{path}**", verdict, host + path, len(host + path))


class Automaton:
    """Bit masks of a list of patterns."""

    def __init__(self, patterns: Sequence[str]):
        bits: list[tuple[bytes, str]] = []
        self.first, self.last = [], []
        for pattern in patterns:
            self.first.append(len(bits))
            gap = ""
            bits.append((b"", ""))
            for part in re.findall(r"\*\*+|\*|[^*]+", pattern):
                if part[0] == "*":
                    gap = max(gap, part[:2], key=len)
                    bits[-1] = (bits[-1][0], max(bits[-1][1], gap, key=len))
                else:
                    bits += [(bytes([c]), "") for c in part.encode()]
                gap = ""
            self.last.append(len(bits) - 1)
        self.words = max(1, -(-len(bits) // 64))
        self.step = [sum(1 << i for i, (own, _) in enumerate(bits) if own == bytes([c])) for c in range(256)]
        anything = sum(1 << i for i, (_, gap) in enumerate(bits) if gap == "**")
        in_part = sum(1 << i for i, (_, gap) in enumerate(bits) if gap)
        self.stay = [anything if c == ord("/") else in_part for c in range(256)]
        self.start = sum(1 << i for i in self.first)
        self.steps, self.stays = self._masks(self.step), self._masks(self.stay)

    def _masks(self, numbers: list[int]) -> np.ndarray:
        return np.array([[n >> 64 * w & (1 << 64) - 1 for w in range(self.words)] for n in numbers], np.uint64)

    def run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and pattern, whether the pattern fits the whole text."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        state = np.tile(self._masks([self.start]), (len(order), 1))
        unread = len(order)
        at = 0
        while (unread := int(np.searchsorted(-sizes[:unread], -at, side="left"))) > FEW:
            c = data[starts[:unread] + at]
            now = state[:unread]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:unread] = (moved & self.steps[c]) | (now & self.stays[c])
            at += 1
        for i in range(unread):
            bits = sum(int(w) << 64 * k for k, w in enumerate(state[i]))
            for c in data[starts[i] + at : starts[i] + sizes[i]].tolist():
                bits = (bits << 1 & self.step[c]) | (bits & self.stay[c])
            state[i] = self._masks([bits])[0]
        last = np.array(self.last, np.int64)
        fits = np.empty((len(order), len(last)), bool)
        fits[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return fits


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict on each URL: ``id_column``, host, path, rule, verdict.

    ``rule`` is the deciding rule's name, null where it has none or no rule fits; then ``default``
    is the verdict.  A URL that is null or has no ``://`` has an empty host and path.  Repeated rows
    stay, a null id stays null, other columns are ignored, and an empty table gives no rows.
    """
    ranked = sorted(rules, key=lambda r: -r.rank)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([r.pattern for r in ranked])
        names = pa.array([r.name for r in ranked] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())
        for batch in (s for b in batches for s in slices(b, "subject")):
            fits = automaton.run(*text_bytes(batch.column("subject")))
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(batch), np.int64)
            first = pa.array(first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], names.take(first), verdicts.take(first)], [id_column, "host", "path", "rule", "verdict"])

    url = F.col(url_column)
    cut = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    cut = cut.select("*", F.concat(F.lit("."), "host", "path").alias("subject"))
    kind = pages.schema[id_column].dataType.simpleString()
    return cut.mapInArrow(judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
