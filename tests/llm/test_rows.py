"""Row-wise operators against plain Python on small made-up rows, odd ones included."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countyline.llm import chats, line_quality, token_counts, token_files, url_rules, warc
from countyline.session import fresh_path

# Made-up texts: repeated lines and words, symbols, control strings, odd spaces and characters.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c a b",
    "The first line is fine.\nThe first line is fine.\n\nAnother one, here.\n| Home | News | Login |\n### $$$ %%%",
    "word " * 3000,
    " ".join(f"w{i}" for i in range(5000)),
    "Él  dijo:\u00a0«no»\x0b\x0c\r\nstraße İstanbul 中文字 😀 e\u0301 don't I'LL <|endoftext|> <|startoftext|>x",
    "x" * 100_000,
    "tail ends in space ",
    "<|im_end|><|im_start|>assistant ok",
    "<\\|im_end|> <\\\\| < | <",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts=TEXTS):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(1, "", "clash", 1), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, n_tokens long")


def test_quality_measures_match_plain_python(spark):
    docs = documents(spark)
    got = Counter(tuple(r)[:7] for r in line_quality.judge_quality(docs).collect())
    want = Counter()
    for doc_id, text, *_ in docs.collect():
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    assert got == want
    assert line_quality.judge_quality(docs.limit(0)).count() == 0


def test_prose_stays_and_decoration_goes(spark):
    prose = "\n".join(f"Town{i} had{i} rain{i} on day {i}, says reader{i}." for i in range(12))
    decorated = "\n".join(f"*** word{i} ### other{i} $$$ | more{i} | %%%" for i in range(20))
    shouted = "\n".join(f"BUY NOW{i}!! CHEAP DEALS{i}!! CALL US TODAY{i}!!" for i in range(20))
    half = prose + "\n| Home | News | Login |\nAll rights reserved."
    got = {r.doc_id: r for r in line_quality.judge_quality(documents(spark, [prose, decorated, shouted, half])).collect()}
    assert [got[i].kept for i in range(4)] == [True, False, False, True]
    assert got[3].clean_text == prose


def test_prose_may_mention_what_notices_say(spark):
    # A made-up article in one paragraph.
    article = " ".join(f"In town{i} people{i} baked bread{i} and sold it{i}." for i in range(12)) + " Their cookies went first, and visitors had to sign in at the door."
    notices = ["We use cookies to improve your visit.", "Subscribe to our newsletter today.", "This work is licensed under the GNU General Public License, version 3."]
    got = {r.doc_id: r for r in line_quality.judge_quality(documents(spark, [article, "", "\n".join([article, *notices])])).collect()}
    assert got[0].kept and got[0].clean_text == article
    assert got[2].kept and got[2].clean_text == article


def test_short_prose_with_symbols_stays_and_notices_in_four_languages_go(spark):
    # Made-up lines.
    prose = ["Profits rose $3 million.", "AT&T cut prices.", "About 5% of them left.", "Bread & butter went first.", "He came in #1 again."]
    notices = [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Bitte lesen Sie unsere Datenschutzerklärung.",
        "Todos los derechos reservados.",
        "Lea nuestra Política de Privacidad.",
        "Tous droits réservés.",
        "Consultez nos conditions générales d'utilisation.",
    ]
    lines = spark.createDataFrame([(x,) for x in prose + notices + ["Some words here.%%% more.%%%"]], "line string")
    got = {r.line for r in lines.filter(~line_quality.line_fails(F.col("line"))).collect()}
    assert got == set(prose)


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark)
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, path, 100).collect())
    want = Counter()
    for doc_id, text, *_ in docs.collect():
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        want[doc_id, len((text or "").encode()), n, n > 100] += 1
    assert got == want
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_files_give_back_every_id(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 4000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark)
    folder = fresh_path(spark, "tokens")
    written = token_files.write_token_files(docs, folder, path, 2).collect()
    assert len(written) > 2
    got = token_files.read_token_files(spark, folder).collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    want, start = [], 0
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        want.append((row.doc_id, start, len(ids), zlib.crc32(data), data))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    with token_files.open_file(written[-1].file) as f:
        file = token_files.TokenFile(f.read())
    assert [file.token(i) for i in range(file.n_tokens)] == file.tokens().tolist()
    token_files.write_token_files(docs.limit(3), folder, path, 2)
    again = token_files.read_token_files(spark, folder, with_ids=False)
    assert again.count() == len(want) + 3 and again.agg({"start": "max"}).first()[0] > want[-1][1]


def test_empty_table_writes_no_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_files.write_token_files(documents(spark).limit(0), fresh_path(spark, "tokens"), path, 2).count() == 0


def test_chats_read_back_as_they_were(spark, monkeypatch):
    # Made-up turns: control strings, null and repeated turns, and a chat longer than a batch.
    turns = [(c, i, "assistant" if i % 2 else "user", t) for c in (3, 1, 2) for i, t in enumerate(TEXTS)]
    turns += [(1, 0, "user", None), (9, 0, None, "x"), (9, 1, "sys\ntem\\n<|im_end|>", "y"), (None, 0, "assistant", "lost"), (None, 1, "assistant", "")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, chat string")
    formatted = chats.format_chats(table)
    got = {r.conv_id: r for r in chats.summarize_chats(formatted).collect()}
    assert set(got) == {1, 2, 3, 9, None}
    for conv_id, row in got.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: (t[1], t[2] or "", t[3] or ""))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    chat = formatted.filter("conv_id = 1").first().chat
    assert chat.count("<|im_start|>") == got[1].n_turns and got[1].formatted_chars == len(chat)
    assert chats.format_chats(table.limit(0)).count() == 0


def test_wildcards_match_as_regular_expressions():
    import random

    import pyarrow as pa

    from countyline.llm.words import text_bytes

    patterns = ["*.org/**", "*.example.org/es/**", "a*b", "**x", "abc", "*a/b**c", "**"] + ["*." + "x" * i + ".com/**" for i in range(1, 20)]
    as_regex = {"**": ".*", "*": "[^/]*"}
    regexes = [re.compile("".join(as_regex.get(x) or re.escape(x) for x in re.findall(r"\*\*|\*|[^*]+", p)), re.S) for p in patterns]
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab/xc.", k=draw.randrange(12))) for _ in range(2000)] + ["", ".example.org/es/4", ".xxx.com/" + "q" * 5000, ".é.org/"]
    fits = url_rules.Automaton(patterns).run(*text_bytes(pa.array(texts)))
    assert [[bool(r.fullmatch(t)) for r in regexes] for t in texts] == fits.tolist()


def test_url_verdicts(spark):
    urls = {
        "https://WWW.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://a.com/x.example.org/es/1": ("a.com", "/x.example.org/es/1", None, "allow"),
        "http://a.org?q=/es/": ("a.org", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://cheap.casino.net/a://b.org/": ("cheap.casino.net", "/a://b.org/", None, "block"),
    }
    rules = [url_rules.site_rule("org", "/", "allow"), url_rules.site_rule("example.org", "/es/", "block"), url_rules.site_rule("example.org", "/en/1", "block"), url_rules.Rule("*casino*/**", "block", None, 0)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def test_captures_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    # Made-up pages: equal payloads, missing ones, a header-like payload and one over many reads.
    html = ["same", "same", "same", "", None, "a\r\n\r\nWARC/1.1\r\nb", "é" * 300_000, "only"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: 1" if i else None, h, 0) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    folder = fresh_path(spark, "archives")
    warc.write_captures(pages, folder)
    records = warc.read_records(spark, folder)
    rows = warc.assemble_captures(records).collect()
    assert len(rows) == len(html) and records.count() == 3 * len(html)
    ids = {r.response.record_id for r in rows}
    import json

    for row in rows:
        about = json.loads(row.metadata.block)
        payload = (html[about["page_id"]] or "").encode()
        same = [i for i, h in enumerate(html) if (h or "").encode() == payload]
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.response.payload_bytes == len(payload)
        first = about["page_id"] == max(same)
        assert row.response.type == ("response" if first else "revisit")
        assert about["refers_to"] == (None if first else max(same))
        assert first or row.response.refers_to in ids
        if first:
            assert row.response.block.endswith(payload)
    empty = fresh_path(spark, "archives")
    assert warc.write_captures(pages.limit(0), empty).count() == 0
    assert warc.assemble_captures(warc.read_records(spark, empty)).count() == 0
    warc.write_captures(pages, folder)
    assert warc.assemble_captures(warc.read_records(spark, folder)).count() == 2 * len(html)
