"""The operators' results worked out row by row in plain Python."""

import hashlib
import re
from collections import defaultdict


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def exact_copies(docs):
    """doc_id -> (keep_id, group_size, digest)."""
    groups = defaultdict(list)
    clean = {d: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for d, t in docs}
    for d, t in clean.items():
        groups[t].append(d)
    return {d: (min(groups[t]), len(groups[t]), sha(t)) for d, t in clean.items()}


def contamination(docs, items):
    """doc_id -> (n_words, n_hit, n_items, digest of the items)."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    owners = defaultdict(set)
    for item, text in items:
        words = word.findall(ascii_lower(text or ""))
        span = min(10, len(words))
        for i in range(len(words) - span + 1) if words else ():
            owners[tuple(words[i : i + span])].add(str(item))
    spans = {len(w) for w in owners}
    found = {}
    for d, text in docs:
        words, hit, held = word.findall(ascii_lower(text or "")), set(), set()
        for span in spans:
            for i in range(len(words) - span + 1):
                if (window := tuple(words[i : i + span])) in owners:
                    hit.update(range(i, i + span))
                    held |= owners[window]
        found[d] = (len(words), len(hit), len(held), sha(",".join(sorted(held))))
    return found


def near_copies(docs, similarity):
    """doc_id -> (set size, smallest id reachable over links)."""
    sets = {}
    for d, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for d, s in sets.items():
        for shingle in s:
            holders[shingle].append(d)
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for d, s in sets.items():
        common = defaultdict(int)
        for shingle in s:
            for other in holders[shingle]:
                common[other] += 1
        for other, n in common.items():
            if 100 * n >= similarity * (len(s) + len(sets[other]) - n):
                low, high = sorted((root(d), root(other)))
                group[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def secrets(docs):
    """doc_id -> (n_assign, n_access, n_hex, digest of the spans)."""
    letters = lambda w: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
    names = "|".join(map(letters, ["password", "passwd", "secret", "token", "api_?key"]))
    assign = re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = {}
    for d, text in docs:
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        counts = [sum(s[1] == rank for s in spans) for rank in range(3)]
        found[d] = (*counts, sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))))
    return found


def conversations(turns):
    """conv_id -> (n_turns, digest of all turns, length and digest of the assistant's texts)."""
    chats = defaultdict(list)
    low = lambda value: (value is not None, value)
    for c, turn, role, text in turns:
        chats[c].append((low(turn), role or "", text or ""))
    found = {}
    for c, rows in chats.items():
        rows.sort()
        said = "".join(text for _, role, text in rows if role == "assistant")
        found[c] = (len(rows), sha("".join(f"{role}\n{text}\n" for _, role, text in rows)), len(said), sha(said))
    return found
