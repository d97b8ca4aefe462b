"""Near-duplicate groups against a comparison of all pairs of small made-up documents."""

import random
import re

from countyline.llm import jaccard_join
from countyline.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_pairs(rows, percent=80):
    """Least reachable id of each document, from comparing every pair."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", 4)
    draw = random.Random(11)
    common = [[f"c{p}w{i}" for i in range(30)] for p in range(4)]
    texts = [None, "", " \n", "One", "one", "one two three four", "one two three", "word " * 900]
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(draw.choice([6, 20, 60, 300]))]
        # Copies with few edits up to so many that only some of them still link.
        texts += [" ".join(edited(draw, base, draw.randrange(0, 1 + len(base) // 18))) for _ in range(9)]
    for _ in range(60):
        # Documents made of passages that many others hold, too.
        picked = draw.sample(common, draw.choice([1, 2, 3]))
        texts.append(" ".join(w for p in picked for w in p) + f" own{draw.randrange(9)}" * draw.randrange(3))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows] + [(3, "One", "clash"), (None, "one", "clash")], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_groups(docs).collect()}
    want = groups_by_pairs(rows)
    assert len({c for _, c in want.values()}) < len(want) - 60
    assert got == want
    assert jaccard_join.link_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 301)}, 1000: 1000, 1001: 1000}
