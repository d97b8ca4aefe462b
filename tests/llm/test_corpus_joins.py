"""Repeated passages, benchmark leaks and source mixtures on small made-up tables."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countyline.llm import decontaminate, jobs, mixture, repeated_passages


def words(draw, n):
    return [f"{draw.choice('abcdefgh')}{draw.randrange(10**6)}" for _ in range(n)]


def test_repeated_passages_are_found_in_full(spark):
    draw = random.Random(2)
    passages = [words(draw, n) for n in (50, 51, 80, 400)]
    texts, want = [], {}
    for i in range(60):
        before, passage = words(draw, draw.randrange(0, 90)), passages[i % 4]
        texts.append(before + passage + words(draw, draw.randrange(0, 90)))
        want[i] = (len(before), len(before) + len(passage), i % 4 if i > 3 else i + 4)
    texts += [words(draw, 500), passages[2][:49], [], words(draw, 49)]
    rows = [(i, " ".join(t), "clash") for i, t in enumerate(texts)] + [(90, None, "clash"), (91, " ", "clash"), (None, " ".join(passages[0]), "clash"), (0, " ".join(texts[0]), "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    got = {r.doc_id: (r.start_word, r.end_word) for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {i: w[:2] for i, w in want.items()}
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_passages.repeated_passages(docs, min_words=20)


def test_every_repeated_run_of_words_is_found(spark):
    draw = random.Random(5)
    common, passage, own = words(draw, 32), words(draw, 18), words(draw, 12)
    # Texts that share 32 words stand between the two that share 50; others repeat themselves.
    texts = [words(draw, 9) + common + (passage if i in (3, 40) else words(draw, 18)) + words(draw, 9) for i in range(60)]
    texts += [own * 6, own * 6, words(draw, 5) + own * 5 + words(draw, 70), ["same"] * 120]
    sentences = [words(draw, draw.randrange(5, 30)) for _ in range(12)]
    texts += [sum((draw.choice(sentences) for _ in range(draw.randrange(2, 14))), []) for _ in range(80)]
    places = defaultdict(set)
    for i, text in enumerate(texts):
        for k in range(len(text) - 49):
            places[tuple(text[k : k + 50])].add((i, k))
    want = defaultdict(set)
    for i, k in (p for where in places.values() if len(where) > 1 for p in where):
        want[i].update(range(k, k + 50))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = defaultdict(set)
    for r in repeated_passages.repeated_passages(docs).collect():
        assert not got[r.doc_id] & set(range(r.start_word - 1, r.end_word + 1))
        got[r.doc_id].update(range(r.start_word, r.end_word))
    assert {3, 40, 60, 61, 62, 63} <= set(want)
    assert got == want


def test_leaks_with_other_names_and_numbers(spark):
    # Made-up questions.
    items = [
        "On Monday the farmer named Tom sold 12 kg of ripe apples to his neighbour and later Tom bought 3 new baskets.",
        "which of these four gases is most common in the dry air close to the ground",
        "short one",
        None,
        "There are 3 boys on the old bridge and each of them carries 3 apples home for the feast.",
    ]
    filler = "nothing in this part has to do with any question at all and it goes on for a while. "
    texts = {
        0: filler + items[0] + " " + filler,
        1: filler + items[0].replace("Tom", "Ann").replace("12", "250").replace("3 ", "7 ").replace("kg", "lb"),
        2: items[0].replace("Tom", "Ann", 1),
        3: filler + items[1].upper().lower(),
        4: filler * 9,
        5: None,
        6: "",
        7: " ".join(items[1].split()[:6]) + " " + filler,
        8: filler + items[4].replace("3", "5", 1).replace("3", "4"),
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(3, texts[3], "clash"), (None, texts[0], "clash")], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([*enumerate(items), (1, items[1]), (None, "x")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark)
    got = {(r.doc_id, r.item_id): r.share for r in found.collect()}
    assert set(got) == {(0, 0), (1, 0), (2, 0), (3, 1), (8, 4)}
    assert got[0, 0] > 0.9 and got[2, 0] < got[0, 0]
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_in_capitals(spark):
    # Made-up questions.
    item = "Each morning the old baker fills 14 round baskets with fresh bread and carries them up the hill to Maria."
    loud = "HOW MANY LOAVES DOES THE BAKER SELL WHEN HALF OF THE VILLAGE IS AWAY FOR THE WEEK"
    filler = "nothing in this part has to do with any question at all and it goes on for a while. "
    texts = [item.upper(), filler + item.title(), item.upper().replace("14", "29"), loud.lower(), loud, filler.upper() * 3, filler + loud[:30]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (1, loud), (1, "another text under the same id that nobody has copied")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == dict.fromkeys([(0, 0), (1, 0), (2, 0), (3, 1), (4, 1)], 1.0)


def test_leaks_of_short_questions(spark):
    # Made-up questions.
    items = ["Who wrote Hamlet?", "Rome fell. When?", "Why?", "a b c d", None, "How many moons has the planet Mars in all?"]
    texts = [
        "Here is a quiz. Who wrote Hamlet? Nobody knew.",
        "Question:\nwho wrote hamlet\nAnswer: a poet",
        "She told us who wrote Hamlet and why. Why?",
        "When? They asked again. Rome fell.",
        "Rome fell. Nobody knows since then.",
        None,
        "",
        "How many moons has the planet Mars in all? Who wrote Hamlet?",
    ]
    docs = spark.createDataFrame([*[(i, t, "clash") for i, t in enumerate(texts)], (0, texts[0], "clash"), (None, items[0], "clash")], "doc_id long, text string, sentences string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (None, "a b")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.share) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert got == [(0, 0, 1.0), (1, 0, 1.0), (3, 1, 1.0), (7, 0, 1.0), (7, 5, 1.0)]


def test_budgets_fill_siblings_before_other_branches(spark):
    leaves = [("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000), (None, "x", 10)]
    table = spark.createDataFrame(leaves, "domain string, lang string, size long")
    weights = {"domain": {"a": 3.0, "b": 1.0}, "lang": {"x": 3.0, "y": 1.0}}
    got = {(r.domain, r.lang): round(r.budget) for r in mixture.leaf_budgets(table, ["domain", "lang"], weights, F.lit(1210.0), 1.0).collect()}
    # The null domain takes 10 of its 242; a gets 900, of which x can only take 100.
    assert got == {("a", "x"): 100, ("a", "y"): 800, ("b", "x"): 225, ("b", "y"): 75, (None, "x"): 10}
    more = {(r.domain, r.lang): round(r.budget) for r in mixture.leaf_budgets(table, ["domain", "lang"], weights, F.lit(10.0**6), 2.0).collect()}
    assert more == {(d, g): 2 * n for d, g, n in leaves}


def test_nodes_without_weight_pass_their_budget_on(spark):
    leaves = [("a", "x", 500), ("a", "y", 500), ("b", "x", 10), ("b", "y", 500), ("b", "z", 500)]
    table = spark.createDataFrame(leaves, "domain string, lang string, size long")
    weights = {"domain": {"a": 1.0, "b": 1.0}, "lang": {"x": 1.0, "y": 0.0}}
    got = {(r.domain, r.lang): round(r.budget) for r in mixture.leaf_budgets(table, ["domain", "lang"], weights, F.lit(1000.0), 1.0, unnamed_weight=0.5).collect()}
    # Both domains get 500; x can only take 10 of b's, and z, which is not named, the rest.
    assert got == {("a", "x"): 500, ("b", "x"): 10, ("b", "z"): 490}
    got = {(r.domain, r.lang): round(r.budget) for r in mixture.leaf_budgets(table, ["domain", "lang"], weights | {"lang": {"x": 1.0, "y": 0.0, "z": 0.0}}, F.lit(505.0), 1.0).collect()}
    # Without y and z, b has room for 10 only.
    assert got == {("a", "x"): 495, ("b", "x"): 10}


def test_mixture_takes_prefixes_of_seeded_epochs(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 3}", "clash") for i in range(3000)] + [(3000, None, None, "clash"), (5, "w " * 6, "s2", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    weights = {"source": {"s0": 8.0, "s1": 1.0, "s2": 0.0}}
    levels = {"source": F.col("source")}

    def mix(seed):
        out = mixture.mix_sources(docs, levels, mixture.word_count(F.col("text")), weights, total_tokens=9000, seed=seed)
        return {r.row.doc_id: r.copies for r in out.collect()}

    chosen, used = mix(1), defaultdict(int)
    for i, _, source, _ in rows[:3000]:
        used[source] += chosen.get(i, 0) * (1 + i % 7)
    assert used["s2"] == 0
    assert 8000 - 7 <= used["s0"] <= 8000 and 1000 - 7 <= used["s1"] <= 1000
    assert {chosen[i] for i in chosen if i % 3 == 0 and i < 3000} == {2, 3} or len({chosen[i] for i in chosen if i % 3 == 0}) <= 2
    assert chosen == mix(1) != mix(2)
    assert mixture.mix_sources(docs.limit(0), levels, mixture.word_count(F.col("text")), weights).count() == 0


def test_language_weights_hold_in_tokens(spark):
    # Made-up texts; the French ones have many tokens and no spaces.
    texts = {"en": "the old town ", "de": "Wasserstraßenbau ", "es": "había ", "fr": "水路工程"}
    rows = [(i, texts[lang] * (5 + i % 9), lang, "site-1") for i, lang in enumerate(["en", "de", "es", "fr"] * 400)]
    docs = spark.createDataFrame([*rows, (None, None, "en", "site-1")], "doc_id long, text string, lang string, source string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.OUTPUT_TOKENIZER))
    size, used = {i: len(tokenizer.encode(text).ids) for i, text, *_ in rows}, defaultdict(int)
    for r in jobs.mixed_documents(docs, ["doc_id", "lang", "source"]).collect():
        assert r.row.n_tokens == size.get(r.row.doc_id, 0)
        used[r.lang] += r.copies * r.row.n_tokens
    # English is used up after four epochs; the others share what it leaves by their weights.
    total, most = sum(size.values()), 4 * sum(size[i] for i, _, lang, _ in rows if lang == "en")
    english = min(0.6 * total, most)
    want = {"en": english, **{lang: (total - english) * w / 0.4 for lang, w in (("de", 0.15), ("es", 0.15), ("fr", 0.1))}}
    most_of = {lang: 4 * sum(size[i] for i, _, g, _ in rows if g == lang) for lang in texts}
    assert all(want[lang] <= most_of[lang] for lang in texts), (want, most_of)
    assert all(abs(used[lang] - want[lang]) <= max(size.values()) for lang in texts)
