"""Fingerprints and their groups compared with a plain search over all pairs, on built rows."""

import random
import re

import numpy as np
import xxhash

from sluice.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id reachable over fingerprints at most 2 bits apart, by id."""
    group = {}
    for start in sorted(prints):
        reached = [start] if start not in group else []
        while reached:
            here = reached.pop()
            group[here] = start
            reached += [i for i in prints if i not in group and (prints[i] ^ prints[here]).bit_count() <= 2]
    return group


def test_close_fingerprints_share_an_anchor():
    chance = random.Random(5)
    for _ in range(200):
        value = chance.choice([0, 2**64 - 1, chance.getrandbits(64)])
        other = value ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64))
        first, second = simhash.anchors(np.array([value, other], np.uint64))
        assert set(first.tolist()) & set(second.tolist())
        assert len(set(first.tolist())) == len(first) <= 33
        assert all((a ^ value).bit_count() <= 2 for a in first.tolist())


def test_groups(spark):
    chance = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "One", "one", "Two words", "É a\xa0b c", "x " * 70_000]
    for _ in range(12):
        words = chance.choices(vocabulary, k=chance.choice([5, 90, 400]))
        texts += [" ".join(words)] * 2
        for _ in range(6):
            words[chance.randrange(len(words))] = chance.choice(vocabulary)
            texts.append("\n".join(words))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = simhash.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert 12 < len(set(groups.values())) < len(set(prints.values()))


def test_odd_ids(spark):
    rows = [(None, "a b c d"), (None, "nobody else says this"), (3, "a b c d"), (3, "a b c d"), (2, "A b c d")]
    found = simhash.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found.collect()) == sorted(
        [("None", "2"), ("None", "None"), ("3", "2"), ("3", "2"), ("2", "2")]
    )
    assert simhash.group_by_fingerprint(found.limit(0).selectExpr("doc_id", "fingerprint text")).count() == 0
