"""The prefix trie against plain dictionaries over rebuilt turn lists, on made-up chats."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from countyline.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def heads():
    conv_id = F.col("conv_id")
    return prefix_trie.Heads(conv_id - conv_id % 20, F.crc32(conv_id.cast("string").cast("binary")) % 4, 3)


def brute_force(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", (r[3] or "").encode())):
        own[conv_id].append((role or "", text or ""))
    own.pop(None, None)
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in sorted(own.items()):
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
            if d:
                children[rebuilt[: d - 1]].add(rebuilt[:d])
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


def made_up_chats(seed):
    """Chats from few texts, so that many start alike; with odd turns, repeated rows and a long chat."""
    pick = random.Random(seed)
    texts = ["hi", "hi there", "what is  new?", "", None, "ok\nfine", "a b c d e"]
    rows = []
    for c in [*range(0, 130), 407, 408, 2**40]:
        if c % 20 == 0 and pick.random() < 0.3:
            continue
        n = pick.choice([1, 2, 3, 4, 5, 6])
        rows += [(c, pick.choice([t, t, t, None]), pick.choice(["user", "assistant", None]) if pick.random() < 0.2 else "user", pick.choice(texts), "x", 1) for t in range(n)]
    rows += pick.sample(rows, 20)
    rows += [(9, t, "user", f"turn {t % 7}", "x", 1) for t in range(900)]
    return rows + [(None, 1, "user", "no chat", "x", 1)]


def test_trie_equals_brute_force(spark, monkeypatch):
    # Small blocks, so that the long chat and the id lists need several.
    monkeypatch.setattr(prefix_trie, "BLOCK", 16)
    for seed in range(2):
        rows = made_up_chats(seed)
        turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = prefix_trie.prefix_trie(turns, heads()).collect()
        assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_empty_table_has_no_prefixes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), heads()).count() == 0
