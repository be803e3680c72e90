"""The text operators against plain statements of what they compute, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from followgraph.llm import bpe, exact_dedup, line_dedup, mixing, quality, simhash, unit_dedup
from followgraph.plans.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# ---------------------------------------------------------------- exact copies

def test_exact_copies(documents, odd_texts):
    groups = defaultdict(list)
    for i, t in enumerate(odd_texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    found = by_id(exact_dedup.find_copies(documents(odd_texts)))
    assert len(found) == len(odd_texts)
    for text, ids in groups.items():
        for i in ids:
            want = (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(found[i])[1:] == want


def test_directory_splits_overfull_buckets():
    held = Counter(random.Random(2).choices(range(64), k=900)) + Counter({5: 700})  # one slot is overfull by itself
    buckets = exact_dedup.directory(held, 6, 40)
    slots = [range(first, first + (1 << 6 - bits)) for first, bits in buckets]
    assert [s for r in slots for s in r] == list(range(64))
    assert all(len(r) == 1 or sum(held[s] for s in r) <= 40 for r in slots)


def test_owners_chain_different_texts_with_one_key(spark):
    rows = [(7, "a", 3, 2), (7, "b", 1, 1), (7, "a", 2, 5), (8, "a", None, 1), (8, "a", 9, 1), (9, "c", None, 4)]
    texts = spark.createDataFrame(rows, "key bigint, text string, keep_id bigint, group_size bigint").coalesce(1)
    got = {(r.key, bytes(r.digest)): (r.keep_id, r.group_size) for r in exact_dedup.owned_entries(texts).collect()}
    sha = {t: hashlib.sha256(t.encode()).digest() for t in "abc"}
    assert got == {(7, sha["a"]): (2, 7), (7, sha["b"]): (1, 1), (8, sha["a"]): (9, 2), (9, sha["c"]): (None, 4)}


def test_exact_copies_with_text_ids(documents):
    docs = documents(["same  text", "other", "same text", "same\ntext"]).withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    assert {r.doc_id: r.keep_id for r in exact_dedup.find_copies(docs).collect()} == {"d0": "d0", "d1": "d1", "d2": "d0", "d3": "d0"}
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == ["d0", "d1"]


def test_drop_copies_keeps_columns_and_clashing_names(documents, odd_texts):
    docs = documents(odd_texts).withColumn("key", F.lit(1)).withColumn("keep_id", F.lit("x"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [
        i for i, r in sorted(by_id(exact_dedup.find_copies(docs)).items()) if r["kept"]
    ]


# ---------------------------------------------------------------- near copies

def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_texts):
    for t in odd_texts:
        assert simhash.fingerprint(t, 3) == plain_fingerprint(t)


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for x in list(bits):  # chains and dense groups around each
        for _ in range(12):
            for b in rng.sample(range(64), rng.randint(1, 4)):
                x ^= 1 << b
            bits.add(x)
    bits = sorted(bits)
    group = {i: i for i in range(len(bits))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(bits):
        for j in range(i):
            if (x ^ bits[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    rows = [(x - (1 << 64) if x >> 63 else x, i) for i, x in enumerate(bits)]
    marked = spark.createDataFrame(rows, "bits bigint, first_id bigint")
    links = simhash.links(marked, 3).collect()
    assert all((bits[a] ^ bits[b]).bit_count() <= 3 for a, b in links)
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links)).collect()}
    assert {i: found.get(i, i) for i in range(len(bits))} == {i: root(i) for i in range(len(bits))}


def test_keep_one_of_each_group(documents, odd_texts):
    docs = documents(odd_texts).withColumn("bits", F.lit(1))
    found = by_id(simhash.near_duplicates(docs))
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})


# ---------------------------------------------------------------- lines and passages

def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_band_and_segments(edits):
    rng = random.Random(edits)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            k = rng.randint(0, len(b))
            b[k : k + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        b = "".join(b)
        near = distance(a, b) <= edits
        assert line_dedup.within(a, b, edits) == near
        if near and min(len(a), len(b)) > edits:
            short, long = sorted((a, b), key=len)
            own = {k for k, mine in line_dedup.lists_of(short, edits) if mine}
            assert own & {k for k, _ in line_dedup.lists_of(long, edits)}


def test_edited_lines_are_repeats(documents):
    line = "the quick brown fox jumps over the lazy dog again"
    docs = documents([
        line, "unrelated words that stand in a line of their own\n" + line.replace("fox", "fix"),
        line.replace("quick", "quik") + " ", line[::-1], None, "", "short\nshort", " \n\n", "shore\n\n short\n",
    ])
    found = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {0: [], 1: [1], 2: [0], 3: [], 6: [1], 8: [2]}
    cut = by_id(line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs)))
    assert cut[1]["text"].endswith("of their own") and cut[2]["text"] == "" and cut[6]["text"] == "short"
    assert cut[7]["text"] == " \n\n" and cut[8]["text"] == "shore\n\n" and len(cut) == 9


def test_repeated_passages_are_cut_at_their_offsets(documents):
    passage = "This made up passage has a first sentence of some length. And it has a second sentence, which is no shorter."
    texts = [f"Here it begins. {passage} Done.", f"Other words first!\n{passage}\nMore words.", None, "", passage.upper(), "Done."]
    docs = documents(texts)
    spans = unit_dedup.repeated_spans(docs)
    found = by_id(spans)
    assert set(found) == {1, 4} and {r["first_doc_id"] for r in found.values()} == {0}
    cut = by_id(unit_dedup.remove_spans(docs, spans))
    assert cut[1]["text"] == "Other words first!\nMore words." and cut[4]["text"] == ""
    assert [cut[i]["text"] for i in (0, 2, 3, 5)] == [texts[i] for i in (0, 2, 3, 5)]
    start, length = cut[1]["removed"][0]
    assert texts[1][start : start + length].strip() == passage


@pytest.mark.parametrize("unit", ["sentence", "line", "paragraph"])
def test_short_repeats_of_whole_lines(documents, unit):
    docs = documents(["All rights reserved.\n\nNew here. So it is.", "Another text. Read on.\n\nall rights reserved", "New here. So it is.\n\nNew here. And more."])
    cut = by_id(unit_dedup.remove_spans(docs, unit_dedup.repeated_spans(docs, unit)))
    assert [cut[i]["text"].strip() for i in range(3)] == [
        "All rights reserved.\n\nNew here. So it is.", "Another text. Read on.", "New here. And more."
    ]


def test_repeats_with_blank_lines_and_rules_between_are_one_span(documents):
    verses = "One made up verse.\n\nA second one follows.\n---\n\nThen comes the third. It has two sentences."
    texts = [verses, f"New words.\n\n{verses}\n\n***\nNew end.", "Then comes the third. Not the same.\n\nA second one follows."]
    docs = documents(texts)
    found = by_id(unit_dedup.repeated_spans(docs))
    assert {i: (texts[i][r["start"] : r["start"] + r["length"]], r["words"]) for i, r in found.items()} == {
        1: (verses + "\n", 16), 2: ("A second one follows.", 4)
    }
    inline = documents(["Ten or more words stand here, in one sentence. ... And so do they in the next one here.",
                        "Fresh. Ten or more words stand here, in one sentence. ... And so do they in the next one here. New."])
    assert by_id(unit_dedup.repeated_spans(inline))[1]["words"] == 18


# ---------------------------------------------------------------- quality

def test_measurements(documents, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e g", "l\nm\nl\n\n \n l\nl", "# $ <b> word"]
    found = by_id(quality.ledger(documents(texts)))
    for i, t in enumerate(texts):
        t = t or ""
        words = WORD.findall(t)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i])[1:7] == want
        assert found[i]["failed"] & 3 == (len(words) < 10) + 2 * (100 * len(repeated) > 20 * len(words))


def test_policies_and_ablation(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (8,)], "failed int")
    assert rows.where(quality.keeps("base")).count() == 2 and rows.where(quality.keeps("v1")).count() == 1
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality.ablation(rows, "v1").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0), "repeated_lines": (0, 0), "symbols": (1, 1), "word_length": (0, 0)}


# ---------------------------------------------------------------- mixing

def test_mix_meets_its_targets(documents):
    names = ["a", "b", "c", "d", None]
    docs = documents([(i, "w " * (i % 7 + 1), "en", names[min(i % 11, 4)]) for i in range(4000)])
    held = Counter()
    for r in docs.collect():
        held[r["source"]] += len(WORD.findall(r["text"]))
    weight = dict(zip(names, (5, 2, 1, 5, 2)))
    target, left, growing = dict.fromkeys(names, 0.0), 1.5 * sum(held.values()), set(names)
    while left > 1e-6:
        share = left / sum(weight[s] for s in growing)
        left = 0.0
        for s in list(growing):
            target[s] += share * weight[s]
            if target[s] >= 2 * held[s]:
                left += target[s] - 2 * held[s]
                target[s] = 2.0 * held[s]
                growing.discard(s)
    taken = Counter()
    for r in mixing.plan_mix(docs).collect():
        assert r["__mix"]["target"] == pytest.approx(target[r["source"]])
        assert r["__mix"]["copies"] <= 2
        taken[r["source"]] += r["__mix"]["copies"] * r["__mix"]["size"]
    assert all(taken[s] == pytest.approx(target[s], rel=0.15) for s in names)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in mixing.mix(docs).collect())


# ---------------------------------------------------------------- tokens

@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_of_joined_pieces(vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary)
    rng = random.Random(2)
    parts = ["a", "aaaa", " ", "  ", "\n\n ", "'s", "'", "!!", "hello world", "<|endoftext|>", "<|endof", "é", "京都", "12", "😀", "x" * 37, " " * 33]
    for _ in range(400):
        text = "".join(rng.choice(rng.sample(parts, 3)) for _ in range(rng.randint(1, 120)))
        codec = bpe._codec(vocabulary)
        codec.piece, codec.window = rng.choice([5, 17, 60]), rng.choice([1, 8, 64])
        ids = codec.encode(text)
        assert ids == plain.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    bpe._codec.cache_clear()


def test_token_round_trip(documents, odd_texts, vocabulary):
    docs = documents(odd_texts).withColumn("token_ids", F.lit("x"))
    tokens = bpe.encode(docs, vocabulary)
    assert "text" not in tokens.columns and tokens.schema["token_ids"].dataType.simpleString() == "binary"
    back = by_id(bpe.decode(tokens, vocabulary))
    assert [back[i]["text"] for i in range(len(odd_texts))] == [t or "" for t in odd_texts]
    assert all(len(np.frombuffer(r["token_ids"], "<u4")) <= len((odd_texts[r["doc_id"]] or "").encode()) for r in tokens.collect())


# ---------------------------------------------------------------- no rows

def test_empty_tables(documents, vocabulary):
    none = documents([(1, "x", "en", "web")]).where("doc_id is null")
    for result in (
        exact_dedup.find_copies(none), exact_dedup.drop_copies(none), simhash.near_duplicates(none), simhash.keep_one(none),
        line_dedup.repeated_lines(none), unit_dedup.repeated_spans(none), quality.ledger(none), mixing.mix(none),
        bpe.encode(none, vocabulary),
    ):
        assert result.count() == 0
