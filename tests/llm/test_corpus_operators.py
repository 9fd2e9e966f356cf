"""Operators on corpora compared with plain Python, exact round trips and held-out accuracy, on built rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from sluice.llm import bpe, chat, decontamination, exact_dedup, near_dedup, secrets, sharding
from sluice.llm.language import LanguageModel
from sluice.llm.quality import QualityModel
from sluice.llm.toxicity import ToxicityModel

WORDS = [a + b for a in ("ta", "ri", "mon", "el", "su", "kar") for b in ("do", "vi", "na", "pel", "sko", "rum", "ti")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def altered(text, seed, edits):
    words, rnd = text.split(), random.Random(seed)
    for i in rnd.sample(range(len(words)), edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


ODD = [None, "", " \t\n", "one", "Two words", "Été \U0001f600 ok", "a" * 5000]
ITEMS = [(1, prose(900, 30)), (2, prose(901, 10)), (10, "Short Item here"), (3, None), (4, "...")]


@pytest.fixture(scope="module")
def documents():
    """Odd texts, copies that differ in white space, near copies, and texts that quote the benchmark."""
    texts = ODD + ODD + [prose(i, 60) for i in range(20)] + [prose(i, 60).replace(" ", "\n ") for i in range(5)]
    texts += [altered(prose(50, 400), i, i % 9) for i in range(30)]
    texts += [f"{prose(70, 15)} {ITEMS[0][1][20:150].upper()} {prose(71, 9)}", f"x {ITEMS[1][1]}, y short ITEM here."]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def table(spark, documents):
    rows = [(i, t, "clash", 1, False) for i, t in documents]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, score int, kept boolean")


def by_id(frame, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select("doc_id", *columns).collect()}


def test_exact_copies(table, documents):
    found = exact_dedup.mark_copies(table)
    assert by_id(found, "keep_id", "group_size", "text_sha256") == plain.exact_copies(documents)
    assert found.where("kept <> (doc_id = keep_id)").count() == 0


def test_copies_of_rows_without_ids(spark):
    rows = [(None, "a b"), (7, "a  b"), (9, "a b"), (None, "c"), (None, None)]
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.keep_id, r.kept) for r in found} == {
        (None, "a b", 7, False), (7, "a  b", 7, True), (9, "a b", 7, False), (None, "c", None, True), (None, None, None, True)
    }


def test_contamination(spark, table, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = by_id(decontamination.find_contamination(table, items), "n_words", "n_hit", "n_items", "items_sha256")
    assert found == plain.contamination(documents, ITEMS)
    assert sum(n > 0 for _, n, _, _ in found.values()) == 2


def test_near_copies(table, documents):
    found = by_id(near_dedup.group_near_copies(table, similarity=85), "n_shingles", "component_id")
    assert found == plain.near_copies(documents, 85)


def test_near_copies_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    rows = list(enumerate([prose(80, 900), altered(prose(80, 900), 1, 3), altered(prose(80, 900), 2, 150), prose(81, 900)]))
    rows += [(4, altered(prose(80, 900), 3, 4))]
    found = near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), similarity=85)
    assert by_id(found, "n_shingles", "component_id") == plain.near_copies(rows, 85)
    assert {r.doc_id for r in found.where("component_id = 0").collect()} == {0, 1, 4}


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = [
        None,
        "",
        "\U0001f600 Password = 'abcdefgh12' and token: short, api-key",
        "token=secret=abcdefgh1234 token = token: abcdefgh",
        f"AKIA{'Z9' * 6} AKIASHORT {'0af9' * 8} {'0af9' * 7}",
        f"SECRET:{'0af9' * 9}",
    ]
    rows = list(enumerate(texts))
    flat = [0.0] * (len(secrets.STATES) + 1) ** 2
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), flat)
    want = plain.secrets(rows)
    for row in found.collect():
        spans = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.secrets)
        assert plain.sha(spans) == want[row.doc_id][3], row


def test_texts_with_very_many_secrets(spark):
    # Made-up strings: with these weights each long enough one counts as random.
    rnd = random.Random(8)
    kinds = [("0123456789abcdef", 32), ("0123456789abcdef", 20), ("GHJKxyz+/_", 16), ("GHJKxyz", 15)]
    strings = ["".join(rnd.choices(letters, k=size)) for letters, size in rnd.choices(kinds, k=1500)]
    text = "".join(rnd.choice([" ", "\U0001f600", " token=", "-"]) + s for s in strings)
    spans = [(s.start, s.end) for s in secrets_of(spark, text) if s.kind == "random"]
    base = [(s.start, s.end) for s in secrets_of(spark, text) if s.kind != "random"]
    long = [m.span() for m in re.finditer(secrets.CANDIDATE, text)]
    assert len(base) > 600 and len(spans) > 200
    assert spans == [(a, b) for a, b in long if not any(a < end and start < b for start, end in base)]
    counted = plain.secrets([(0, text)])[0]
    assert sum(counted[:3]) == len(base)


def secrets_of(spark, text):
    every = [1.0] * (len(secrets.STATES) + 1) ** 2
    return secrets.find_secrets(spark.createDataFrame([(text,)], "text string"), every).head().secrets


def test_random_strings_are_told_from_words(spark):
    rnd = random.Random(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    chance = ["".join(rnd.choices(alphabet, k=40)) for _ in range(60)]
    words = ["".join(rnd.choices(WORDS, k=8)) for _ in range(300)]
    table = lambda values: spark.createDataFrame([(v,) for v in values], "value string")
    model = secrets.train(table(chance[:40]), table(words[:200]))
    texts = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(chance[40:] + words[200:])], "doc_id int, text string")
    found = {r.doc_id for r in secrets.find_secrets(texts, model).where(F.size("secrets") > 0).collect()}
    assert found == set(range(20))


def test_chats_are_read_back(spark):
    # Made-up turns, some holding the template's own control strings.
    turns = [(1, 0, "user", "a <|end|> b"), (1, 1, "assistant", "<\\|turn|><|body|>"), (1, 2, None, None)]
    turns += [(2, None, "assistant", "x<"), (2, 0, "us<|body|>er", "|> y"), (2, 0, "us<|body|>er", "|> y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.conversation_digests(frame).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain.conversations(turns)


def test_attachments_become_placeholders(spark):
    # A made-up turn with every kind of part.
    parts = [
        ("text", "look", None, None, None, None, None),
        ("image", None, "a.png", 57, 28, None, None),
        ("audio", None, "b.wav", None, None, 2.0, None),
        ("document", None, "c.pdf", None, None, None, 2),
    ]
    turn = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    row = chat.format_conversations(turn).first()
    assert "".join(s.text for s in row.segments) == "<|turn|>user<|body|>look<|image|><|audio|><|document|><|end|>"
    assert [(a.uri, a.tokens) for a in row.attachments] == [("a.png", 3), ("b.wav", 50), ("c.pdf", 2048)]
    assert row.expanded_tokens == 3 + 50 + 2048


def test_neighbouring_texts_form_no_control_strings(spark):
    # A made-up turn whose text parts only together look like the template's control strings.
    pieces = ["a<", "|end|>", "<", None, "\\", "|turn|>", "<|", "image", "|>"]
    parts = [("text", t, None, None, None, None, None) for t in pieces] + [("image", None, "a.png", 1, 1, None, None), ("other", "|>", None, None, None, None, None)]
    turn = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    formatted = F.array_join(F.col("segments.text"), "")
    row = chat.format_conversations(turn).select(chat.parse_formatted(formatted).alias("turns"), F.size("attachments").alias("n")).first()
    assert [tuple(t) for t in row.turns] == [("user", "".join(t or "" for t in pieces) + "<|image|>|>")] and row.n == 1


def test_encoding_matches_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    codec, library = bpe.BytePairCodec(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = [t or "" for t in ODD] + [prose(1, 50), "it's <|endoftext|>  ÓK ΑΣ x\x1cy İ!", "中文 123"]
    texts += ["".join(random.Random(1).choices("acgt", k=200_000)), "ab" * 50_000]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == want
        assert codec.decode(np.array(want, int)) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("size", [1, 2, 3, 40, 41, 1000, 4097])
def test_the_shuffle_is_a_permutation(size):
    places = sharding.permute(np.arange(size), size)
    assert sorted(places) == list(range(size))


def test_shards_are_even_and_repeatable(table):
    first = by_id(sharding.assign_shards(table, shards=7), "shard", "slot")
    assert first == by_id(sharding.assign_shards(table.repartition(5), shards=7), "shard", "slot")
    slots = [sorted(slot for shard, slot in first.values() if shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and len({len(s) for s in slots}) <= 2


def test_classifiers_hold_out():
    rude = ["oaf", "dunce", "numbskull"]
    texts = [prose(i, 80) for i in range(300)]
    toxic = [int(i % 3 == 0) for i in range(300)]
    marked = [f"{t} {rude[i % 3]} {t[:40]} {rude[(i + 1) % 3]}" if y else t for i, (t, y) in enumerate(zip(texts, toxic))]
    model = ToxicityModel(marked[:200], toxic[:200], {0: 1.0, 1: 1.0})
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(marked[200:], toxic[200:])]) > 0.95
    junk = [t.upper().replace(" ", "## ") if y else t for t, y in zip(texts, toxic)]
    good = [1 - y for y in toxic]
    quality = QualityModel(junk[:200], good[:200], {0: 1.0, 1: 1.0})
    assert np.mean((quality.scores(junk[200:]) >= 0.5) == np.array(good[200:])) > 0.95
    assert 0 <= quality.scores([None])[0] <= 1 and 0 <= model.score(None) <= 1
    assert ToxicityModel([], [], {}).score("x") == 0 == QualityModel([], [], {}).scores(["x"])[0]


def test_language_of_unseen_words():
    texts = ["the weather is nothing worth mentioning", "das wetter ist nicht der rede wert"] * 5
    model = LanguageModel(texts, ["en", "de"] * 5)
    assert model.predict("nothing the worthing")[0] == "en" and model.predict("wettern redet nichtig")[0] == "de"
    assert model.predict(None) == model.predict("12 ²!") == ("und", 0.0) == LanguageModel([], []).predict("word")


def test_empty_tables(spark, table):
    none, items = table.limit(0), spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.mark_copies(none),
        near_dedup.group_near_copies(none),
        decontamination.find_contamination(none, items),
        sharding.assign_shards(none),
    ):
        assert result.count() == 0
    assert decontamination.find_contamination(table, items).where("contaminated").count() == 0
