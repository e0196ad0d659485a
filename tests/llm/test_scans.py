"""Secret spans, toxicity scores and chat formatting on small made-up rows."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import chat, secrets, toxicity

# Made-up credentials.
KEY, HEX, LONG_KEY = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "a1B2c3D4e5" * 4


def test_strong_spans_match_the_plain_patterns():
    rng = np.random.default_rng(4)
    pieces = ["password=", "Token : ", "api_key='", "APIKEY\":", "secret", "hunter2hunter2", "short", KEY, "AKIAX", HEX, HEX[:31], " ", "\n", "é🙂", "=", "x.y", "ſecret=abcdefghij"]
    plain = {
        "assign": (re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    }
    for _ in range(500):
        text = "".join(rng.choice(pieces, 12))
        got = [s for s in secrets.scan(text) if s[0] in secrets.BASE]
        want = sorted((m.start(), i, kind, m.end()) for i, (kind, (p, long)) in enumerate(plain.items()) for m in p.finditer(text) if long(m))
        assert got == [(kind, a, b) for a, _, kind, b in want]


def test_weak_parts_need_their_complement():
    weak_id = "ZXCV1234ASDF5678"
    assert secrets.scan(f"id {weak_id} alone") == [] and secrets.scan(f"key {LONG_KEY} alone") == []
    near = f"id {weak_id} key {LONG_KEY} at https://store.example.com:9000/x"
    assert [k for k, _, _ in secrets.scan(near)] == ["identifier", "secret", "endpoint"]
    assert secrets.scan(f"id {weak_id} {'-' * 400} key {LONG_KEY}") == []
    assert secrets.scan("see https://store.example.com") == []


def test_weak_parts_are_linked_within_a_block_of_lines():
    weak_id, certificate = "ZXCV1234ASDF5678", "\n".join(["Ab/+" * 16] * 20)  # made up, too
    block = f"id: {weak_id}\ncertificate:\n{certificate}\nkey: {LONG_KEY}\n"
    for text in (block, f"intro\r\n\r\n{block}\n\nend", block.replace("\n", "\r\n")):
        assert [(k, text[a:b]) for k, a, b in secrets.scan(text)] == [("identifier", weak_id), ("secret", LONG_KEY)]
    assert secrets.scan(block.replace("\nkey", "\n \nkey")) == []


def test_secret_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, f"token={HEX}", "x"), (3, f"token={HEX}", "x"), (None, KEY, None)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, spans string")).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 2, 2]
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(800)]
    rows = []
    for i in range(1500):
        text = list(rng.choice(words, int(rng.integers(3, 200))))
        if i % 7 == 0:
            text.insert(int(rng.integers(0, len(text))), str(rng.choice(["Vile,", "nasty.", "foul"])))
        rows.append((i, " ".join(text), int(i % 7 == 0)))
    rows += [(9000, None, None), (9001, "", 0), (3, rows[3][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").withColumn("score", F.lit("clashing name"))
    model = toxicity.train(docs, docs.where("doc_id % 5 != 0"))
    assert len(model[0]) < 2000  # few weights remain
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(got[i], y) for i, _, y in rows if i % 5 == 0 and i < 1500]
    assert np.mean([(s >= 0.5) == y for s, y in held]) > 0.97
    assert 0 < got[9000] < 0.5 and got[9000] == got[9001]
    nothing = toxicity.train(docs, docs.limit(0))
    assert all(r.score < 0.5 for r in toxicity.score(docs, nothing).collect())


TURNS = [  # made-up chats, with control strings as texts
    (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|> \\<|im_end|> <\\|im_end|> [INST][/INST]<s></s>\n"), (1, 3, "user", ""),
    (1, 2, "assistant", "🙂 second"), (2, None, None, None), (2, 0, "assistant", None), (2, 0, "assistant", None),
    (None, 5, "<|im_sep|>", "<\\\\|im_start|>$1"), (3, 0, "assistant", "long " * 50_000),
]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    got = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    assert len(got) == 4
    for conv, r in got.items():
        own = sorted(((-1 if n is None else n, role or "", text or "") for c, n, role, text in TURNS if c == conv))
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        assert r.loss_text == "".join(text for _, role, text in own if role == "assistant")
        assert r.formatted.count(chat.START) == r.formatted.count(chat.END) == len(own)
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_parts_become_placeholders(spark):
    parts = [("text", "see <|image|>: ", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", None), (None, None, "c", 3)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id bigint, turn bigint, role string, parts {chat.PART}")).first()
    assert row.formatted == "<|im_start|>user<|im_sep|>see <\\|image|>: <|image|><|audio|><|unknown|><|im_end|><|im_start|>assistant<|im_sep|><|im_end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 256), ("audio", "b.wav", None), (None, "c", 3)]
    assert row.attachment_tokens == 259


def test_checksum_of_the_held_out_rule(spark):
    got = spark.range(50).select("id", (F.crc32(F.col("id").cast("string")) % 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in got)
