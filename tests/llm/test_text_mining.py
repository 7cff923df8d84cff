"""Lexical search, MinHash near-duplicates and the source audit against brute-force versions over made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import lexical_search, minhash, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, word string, key string, n long, rank int"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row(doc_id, text, lang="en", source="a"):
    """A document with extra columns whose names the operators use themselves."""
    return (doc_id, text, lang, source, "x", "y", 1, 2)


def prose(rng: random.Random, n: int) -> list[str]:
    return rng.choices(["the", "of", "Und", "été", "a1", "règle", "x" * 20, "Internationalisierung", "word", "nine9"] + [f"w{i}" for i in range(400)], k=n)


def corpus() -> list[tuple]:
    """Made-up documents: near copies of several lengths, exact copies, chains of copies, nulls, empty and long texts, ties."""
    rng = random.Random(5)
    rows = [row(i, " ".join(prose(rng, rng.randint(1, 90))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None])) for i in range(60)]
    for at, size in ((100, 50), (200, 64), (300, 200)):
        base = prose(rng, size)
        for i in range(40):
            copy = list(base)
            for _ in range(i % 4):
                copy[rng.randrange(size)] = f"new{rng.randrange(9999)}"
            rows.append(row(at + i, " ".join(copy), "en", "b"))
    rows += [row(400 + i, "\t".join(["Same", "old", "text"])) for i in range(30)]
    rows += [row(500, None), row(501, ""), row(502, " \n"), row(503, "one"), row(504, "one"), row(505, "one two"), row(506, "ONE  two"), row(507, "?!"),
             row(None, "one two"), row(None, "alone here now"), row(508, " ".join(prose(rng, 30_000))), row(509, "word " * 5_000, "fr", "d"), row(510, None, "fr", "e"),
             row(511, "z" * 100_000, None, None), row(503, "one")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


def best_documents(rows, items, k=20):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda t: pattern.findall((t or "").translate(SMALL))
    counts = [(r[0], Counter(terms(r[1]))) for r in rows]
    sizes = [c.total() for _, c in counts]
    n_docs, n_terms, df = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, c), n in zip(counts, sizes):
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(scored[:k])]
    return out


def test_lexical_search(spark, docs, monkeypatch):
    items = [(1, "the Und"), (2, "word word règle nine9, w1 w2"), (3, "same old"), (4, None), (5, "?"), (6, "nowhere"), (None, "ONE two"), (1, "été")]
    table = spark.createDataFrame([(*i, "z", 0) for i in items], "item_id long, text string, doc_id string, score int")
    want = sorted(best_documents(corpus(), items), key=repr)
    assert sorted(map(tuple, lexical_search.search(docs, table).collect()), key=repr) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)  # several scans
    assert sorted(map(tuple, lexical_search.search(docs, table).collect()), key=repr) == want
    assert lexical_search.search(docs.limit(0), table).collect() == []
    empty = lexical_search.search(docs, table.limit(0))
    assert empty.collect() == [] and empty.columns == ["item_id", "rank", "doc_id", "score"]


def groups_by_similarity(rows):
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(SMALL))
        width = min(3, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                parent[top(i)] = top(j)
    members = defaultdict(list)
    for i, r in enumerate(rows):
        members[top(i)].append(r[0])
    least = {t: min((m for m in ids if m is not None), default=None) for t, ids in members.items()}
    return [(r[0], len(sets[i]), least[top(i)]) for i, r in enumerate(rows)], len(members)


def test_near_duplicates_by_similarity(docs, monkeypatch):
    want, n_groups = groups_by_similarity(corpus())
    monkeypatch.setattr(minhash, "BLOCK", 8)  # large buckets are compared in several blocks
    got = minhash.near_duplicates(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    rows = got.collect()
    assert sorted([tuple(r)[:3] for r in rows], key=repr) == sorted(want, key=repr)
    assert sum(r.kept for r in rows) == n_groups
    assert all(r.doc_id == r.component_id for r in rows if r.kept)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


def test_signatures_estimate_similarity():
    """Bands agree as often as the similarity says, for sets much smaller and larger than the signature."""
    rng = np.random.default_rng(1)
    for size in (12, 60, 2000):
        agree = []
        for _ in range(300):
            own = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64) * np.uint64(2)
            a, b = np.unique(own[:size]), np.unique(own[size // 6:size + size // 6])
            agree.append((minhash.band_keys(a) == minhash.band_keys(b)).mean())
        shared = size - size // 6
        assert abs(np.mean(agree) - (shared / (2 * size - shared)) ** minhash.ROWS) < 0.05


def audited(rows):
    pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r[2] or "", r[3] or ""
        found = pattern.findall((r[1] or "").translate(SMALL))
        uses[lang, source].update(found)
        held[lang].update(set(found))
    out = []
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in held[lang].items() if n >= 3]
        shares = {}
        own = {s: c for (other, s), c in uses.items() if other == lang}
        for s, c in [*own.items(), (None, sum(own.values(), Counter()))]:
            n = sum(c[t] for t in kept)
            shares[s] = {t: 1 + 10**9 * (c[t] + 1) // (n + len(kept)) for t in kept}
        f = lambda p, q: (p - q) * (p - q) // q
        for s, c in own.items():
            pairs = [(o, sum(f(shares[s][t], shares[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, f(shares[s][t], shares[None][t])) for t in kept if c[t] and shares[s][t] > shares[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found) if part == "pair" or i < 200]
    return out


def test_source_audit(docs, monkeypatch):
    want = sorted(audited(corpus()))
    got = source_audit.audit_sources(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == want
    assert source_audit.audit_sources(docs.limit(0)).collect() == []


def test_shares_are_exact_for_huge_counts():
    for uses, total in ((0, 1), (5, 7), (10**13, 2 * 10**14), (123_456_789_012, 290_000_000_000_001)):
        assert source_audit.share(np.int64(uses), np.int64(total)) == 1 + 10**9 * (uses + 1) // total
