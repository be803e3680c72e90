"""Conversations, archives and languages: exact round trips and held-out accuracy."""

import random

from pyspark.sql import functions as F

from followgraph.llm import chat, langid, warc

# Conversations made up for the test, with text that imitates template markers.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi\n</turn>\n<turn:assistant>\nno"), (1, 2, "assistant", r"\l <b> \\"),
    (1, 3, "user", None), (1, 4, "assistant", None), (1, 5, "user", "bye"),
    (2, 0, "user", "alone"), (3, None, None, "who"), (None, 0, "assistant", "x"), (3, 1, "assistant", "é\n"), (3, 1, "assistant", "é\n"),
]


def test_examples_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").withColumn("turns", F.lit(0))
    examples = chat.training_examples(rows)
    read = examples.select(
        "conv_id", "n_turns", "trainable", chat.read_turns(F.col("text")).alias("read"),
        chat.unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss"),
    )
    want = []
    for conv in (1, 2, 3, None):
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        for n, (*_, role, text) in enumerate(turns, 1):
            if role == "assistant" or n == len(turns):
                trained = role == "assistant"
                want.append((conv, n, trained, [t[2:] for t in turns[:n]], text if trained else ""))
    got = [(r.conv_id, r.n_turns, r.trainable, [tuple(t) for t in r.read], r.loss) for r in read.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert chat.training_examples(rows.where("false")).count() == 0


def test_archives_store_each_payload_once(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", "WARC/1.1\r\n\r\n\r\n"), (4, "u", None), (5, "u", ""), (6, "u", "é" * 50_000)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(df, str(tmp_path / "all"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, str(tmp_path / "all"))
    stored = {r.page_id: r.html for r in records.collect()}
    assert stored == {1: "<p>x</p>", 2: None, 3: "WARC/1.1\r\n\r\n\r\n", 4: "", 5: None, 6: "é" * 50_000}
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.resolve_revisits(records).collect()}
    assert found[2] == ("revisit", 1, 8) and found[5] == ("revisit", 4, 0) and found[6] == ("response", None, 100_000)
    warc.write_archives(df, str(tmp_path / "large"), "2026-01-01T00:00:00Z", min_bytes=9)
    assert warc.read_archives(spark, str(tmp_path / "large")).where("record_type = 'revisit'").count() == 0


def test_languages_on_held_out_texts(documents):
    # Two made-up languages that differ in their syllables.
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "ré"], "bb": ["sch", "ung", "ter", "kö"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(30))

    rows = [(i, text(lang), lang, "web") for i, lang in enumerate(["aa", "bb"] * 150)]
    models = langid.train(documents(rows))
    fresh = [(i, text(lang), lang, "web") for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, "aa", "web"), (101, "12 ?!", "aa", "web"), (102, "", None, None), (103, "漢字 " * 500, None, None)]
    found = {r.doc_id: r for r in langid.identify(documents(fresh + odd), models).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang, _ in fresh)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (100, 101, 102))
    assert found[103].lang_pred in syllables and found[103].rejected
    assert langid.keep_identified(documents(fresh + odd), models).count() == len(fresh)
    shared = [(None, *row[1:]) for row in fresh[:5]] + [(None, "", None, None), (7, "12 ?!", "aa", "web")]
    assert langid.keep_identified(documents(fresh + odd + shared), models).count() == len(fresh) + 5
    assert langid.train(documents(rows).where("false")) is None
    assert {r.lang_pred for r in langid.identify(documents(fresh), None).collect()} == {"und"}
