"""Corpus operators against brute-force versions over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    context_tree, decontaminate, exact_dedup, language_id, main_text, mixing, simhash, substring_dedup, token_files, url_filter, warc,
)
from strata.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, repeats within one text, nulls and empty texts."""
    base, shared = words(1, 120), words(2, 50)
    rows = [(i, " ".join(words(100 + i, 60 + i)), "en", "a", None) for i in range(40)]
    rows += [(50 + i, " ".join(base), "en", "a", "x") for i in range(30)]
    rows += [(90 + i, " ".join([*base[:60], f"new{i}", *base[61:]]), "de", "b", None) for i in range(10)]
    rows += [(110 + i, " ".join([*words(300 + i, 20), *shared, *words(400 + i, 20)]), "de", "b", None) for i in range(10)]
    rows += [(130, " ".join(["again"] * 80), None, None, None), (131, " ".join(shared[:35] * 3), "en", "c", None),
             (132, None, "en", "c", None), (133, "", None, "c", None), (134, " \t\n", "en", "a", None), (135, "one\ttwo", "en", "a", None),
             (135, "one  two", "en", "a", None), (None, "one two", "en", "a", None), (136, "É é\x85x", "en", "a", None), (137, "x " * 60_000, "en", "a", None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs):
    by: dict[str, list] = {}
    for doc_id, text, *_ in corpus():
        by.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(doc_id)
    want = sorted(((str(i), min(x for x in v if x is not None), len(v), k) for k, v in by.items() for i in v))
    got = exact_dedup.exact_duplicates(docs, hash_all=True).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(by)


def test_substring_dedup(docs):
    rows = [(i, split(t)) for i, t, *_ in corpus()]
    seen: dict[tuple, int] = {}
    for _, w in rows:
        for i in range(len(w) - 34):
            seen[tuple(w[i:i + 35])] = seen.get(tuple(w[i:i + 35]), 0) + 1
    want = []
    for doc_id, w in rows:
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        want.append((str(doc_id), len(w), len(w) - sum(keep), " ".join(x for x, k in zip(w, keep) if k)))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_crowded_anchors_give_the_same_ranges(docs):
    rows = docs.where("doc_id is not null and text is not null").selectExpr("doc_id as key", "doc_id", "cast(text as binary) as text")

    def covered(shard_words: int) -> set:
        return {(r.doc_id, i) for r in substring_dedup.repeated_ranges(rows, shard_words=shard_words).collect() for i in range(r.a, r.b)}

    assert covered(0) == covered(100_000) != set()


def test_near_duplicates(docs):
    prints = {}
    for doc_id, text, *_ in corpus():
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints[len(prints)] = doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for i, (_, a) in prints.items():
            for j, (_, b) in prints.items():
                if (a ^ b).bit_count() <= 3 and root[j] > root[i]:
                    root[j], changed = root[i], True
    want = sorted((str(i), f, min(x for k, (x, _) in prints.items() if root[k] == root[n] and x is not None)) for n, (i, f) in prints.items())
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fp % 2**64, r.component_id) for r in got) == want


def test_masks_cover_every_pair_within_the_distance():
    """Every choice of parts and thresholds finds all fingerprints that differ in up to three bits."""
    rng = np.random.default_rng(0)
    together = np.full((64, 64), 250.0) + np.eye(64) * 250
    for m in (2, 3, 4):
        parts = simhash.group_bits(1000, together, m)
        assert sorted(b for p in parts for b in p) == list(range(64))
        found = simhash.masks(parts, simhash.plan_thresholds(1000, np.full(64, 0.5), parts, 3)[1])
        for _ in range(500):
            other = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(other & mask == 0 for mask in found)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in component_roots(links).collect()} == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_code_lengths_are_probabilities_and_do_not_depend_on_the_batch():
    texts = [b"abracadabra " * 20, b"simsalabim " * 30]
    tree = context_tree.fit({"a": texts[:1], "b": texts[1:]}, order=2, least=2)
    p = np.exp2(-tree.costs.reshape(2, -1, tree.width)[:, :, 1:]).sum(axis=2)
    assert np.allclose(p, 1, atol=1e-3)
    both, alone = tree.code_lengths([*texts, b"", b"\xff"]), tree.code_lengths(texts[1:])
    assert np.allclose(both[1], alone[0]) and both[2].tolist() == [0, 0] and both[0].argmin() == 0 and both[1].argmin() == 1


def test_language_id(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.train(table.where(~language_id.held_out()))
    known = table.where(language_id.held_out()).select("lang", language_id.identify(F.col("text"), model, spark).alias("f"))
    assert known.agg(F.avg((F.col("lang") == F.col("f.lang")).cast("double"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {tuple(r.f) for r in odd.select(language_id.identify(F.col("text"), model, spark).alias("f")).collect()} == {("und", 0.0)}
    empty = language_id.train(table.limit(0))
    assert odd.union(table.select("text").limit(1)).select(language_id.identify(F.col("text"), empty, spark)["lang"].alias("f")).distinct().count() == 1


def test_languages_with_long_documents_only_are_learned(spark):
    rng = random.Random(5)
    text = lambda letters, n: "".join(rng.choices(f"{letters} ", k=n))
    rows = [(i, text("abcd", 60_000), "aa") for i in range(8)] + [(i, text("cdef", 60_000), "bb") for i in range(8)] + [(i, text("efgh", 500), "cc") for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for some, langs in ((table, ["aa", "bb", "cc"]), (table.where("lang <> 'cc'"), ["aa", "bb"])):
        model = language_id.train(some)
        assert model.labels == langs
        assert some.where(language_id.identify(F.col("text"), model, spark)["lang"] != F.col("lang")).count() == 0


def test_decontamination(spark):
    items = [(i, " ".join(words(900 + i, 30))) for i in range(8)] + [(8, None), (9, "")]
    reworded = items[1][1].split()
    reworded[3::9] = ["other"] * len(reworded[3::9])
    rows = [(i, " ".join(words(2000 + i, 200))) for i in range(60)]
    rows += [(100, " ".join([*words(1, 50), items[0][1].upper(), *words(2, 50)])), (101, " ".join([*words(3, 10), *reworded])), (102, None), (103, "")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100, 0), (101, 1)]
    assert decontaminate.find_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench.limit(0)).count() == 0


def test_mixing(docs, spark):
    tokens = {"a": 1000, "b": 100, "c": 10}
    weights = mixing.weights_at(tokens, mixing.find_exponent(tokens, max_repeats=2))
    assert mixing.repetition(tokens, weights) == pytest.approx(2) and sum(weights.values()) == pytest.approx(1)
    assert mixing.entropy(mixing.weights_at(tokens, mixing.find_exponent(tokens, target_entropy=0.9))) == pytest.approx(0.9)
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    n = {r["source"]: r["count"] for r in mixing.mix(table, max_repeats=1.5).groupBy("source").count().collect()}
    assert n["big"] == 5000 and abs(n["small"] - 1500) < 30
    half = {r["source"]: r["count"] for r in mixing.mix(table, budget=9000, max_repeats=1).groupBy("source").count().collect()}
    assert abs(half["big"] - 2500) < 60 and abs(half["small"] - 500) < 30
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_token_files(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, []
    for doc_id, text in sorted(((i, t or "") for i, t, *_ in corpus() if i != 135), key=lambda x: (x[0] is not None, x[0])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        want.append((doc_id, len(ids), zlib.crc32(np.array(ids, dtype="<u4"))))
    got = sorted(token_files.tokenize_documents(docs.where("doc_id is null or doc_id <> 135")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in got] == want
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_full_piece_memory_forgets_only_what_is_not_in_use(monkeypatch):
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    encoder.encode([" ".join(f"old{i}" for i in range(100)) + " common words"])
    learn, learned = encoder._learn, []
    monkeypatch.setattr(encoder, "_learn", lambda new: (learned.append(set(new)), learn(new)))
    text = "some common words"
    assert np.frombuffer(encoder.encode([text])[0], encoder.type).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert learned == [{"some"}] and set(encoder.known) == {"some", " common", " words"}


def test_token_files_keep_documents_without_an_id(spark):
    ids = [None] * 40 + [token_files.NO_ID, -1, 2**60 + 1, 2**60 + 1]
    rows = spark.createDataFrame([(x, f"text {i}") for i, x in enumerate(ids)], "doc_id long, text string").repartition(4)
    got = sorted(token_files.tokenize_documents(rows).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == ids
    assert len({r.ids_crc32 for r in got}) == len(ids)


def test_pieces_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "\t", "é", "'s", "Hello", "12", "<|endoftext|>", "\x85", "　", "!", "\x1c", "\r\n", "\xa0", "\0", ".", "%,"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder, tokenizer = token_files.PieceEncoder(path), Tokenizer.from_file(path)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.type).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_warc_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a/\r\nx", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, None), (3, "http://b", ""), (4, "http://c", "<p>é</p>\r\n\r\nWARC/1.1")],
                                  "page_id long, url string, html string")
    folder = os.path.join(scratch_dir, "warc")
    warc.write_warc(pages, folder)
    warc.register(spark)
    table = spark.read.format("warc").load(folder)
    got = {r.record_id: (r.warc_type, r.refers_to, r.payload_length, r.payload and r.payload.decode()) for r in table.collect()}
    assert got["<urn:page:1>"] == ("response", None, 21, "<p>é</p>\r\n\r\nWARC/1.1")
    assert got["<urn:page:4>"] == ("revisit", "<urn:page:1>", 21, None)
    assert got["<urn:page:3>"][:3] == ("revisit", "<urn:page:2>", 0)
    assert table.where("warc_type = 'revisit' and payload_length > 0").count() == 1
    assert spark.read.format("warc").option("payload", "false").load(folder).where("payload is not null").count() == 0


def test_url_rules_and_models(spark):
    rows = [(i, f"https://x{i}.example.net/{'en' if i % 2 else 'de'}/{i}") for i in range(400)]
    rows += [(1000, "http://A.Example.ORG/fr/1?x"), (1001, None), (1002, "no scheme"), (1003, "http://notnet/"), (1004, "http://a.com/en/7")]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[1].rule, got[1].verdict, got[2].rule, got[2].verdict) == ("example.net/en/", "allow", "net/", "block")
    assert (got[1000].host, got[1000].path, got[1000].rule) == ("a.example.org", "/fr/1", "org/fr/")
    assert (got[1001].host, got[1001].path, got[1001].rule) == ("", "", None) and got[1003].rule is None and got[1004].verdict == "allow"


def test_url_models_learn_from_every_judged_url(spark):
    # Made-up urls: far more of them than a sample would hold, and every one counts.
    n = 60_000
    made_up = spark.range(n).select(F.concat(F.lit("http://a.example/"), F.format_string("%06d", "id")).alias("url"), F.lit("allow").alias("verdict"))
    counted = url_filter.count_grams(made_up.withColumn("held", F.lit(False)), 4)
    ends = counted.where("gram % 256 = 0 and gram > 0").agg(F.sum("n")).first()[0]
    assert ends == n
    # A letter that only one url in a thousand has, all of them rejected.
    rare = F.when(F.col("id") % 1000 == 7, "~~~~~~").otherwise("aaaaaa")
    judged = spark.range(n).select(F.concat(F.lit("http://b/"), rare, "id").alias("url"), F.when(F.col("id") % 1000 == 7, "block").otherwise("allow").alias("verdict"))
    model = url_filter.train(judged)
    good, bad = model.preference([b"http://b/aaaaaa123", b"http://b/~~~~~~123"])
    assert bad < model.margin <= good


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a>Home</a></nav><article><h1>Fish &amp; chips</h1>
    <p>Two   words<br>more<p>Next <b>bold</b> text.</p></article><div class="comments"><div class="comment"><p>I disagree with all of this.</p></div></div>
    <footer>&copy; me</footer></body></html>"""
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<nav><a>x</a></nav>",)], "html string")
    assert [r[0] for r in rows.select(main_text.extract(F.col("html"))).collect()] == ["Fish & chips\nTwo words more\nNext bold text.", "", "", ""]


def test_main_text_of_pages_whose_head_is_not_closed():
    model = main_text.ContentModel(main_text.LABELLED_PAGES)
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>no</noscript><style>p {}</style>"
    story = "<article><h1>Tides</h1><p>The sea rises twice a day.</p></article>"
    for start in ("</head><body>", "<body>", "", "\n", "<head>"):
        assert model.main_text(f"{head}{start}{story}</body></html>") == "Tides\nThe sea rises twice a day."
    shown = main_text.PageTree(f"{head}Plain <b>text</b>").runs
    assert "".join(text for _, text in shown) == "Plain text"


def test_pipeline_stages_tell_rows_apart_without_ids(spark, scratch_dir):
    a, b, c, d, item = (" ".join(words(i, 80)) for i in range(700, 705))
    rows = spark.createDataFrame([(1, a), (1, a), (2, b), (3, c), (3, b), (None, d), (None, d), (None, c)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "")
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)

    root = f"{scratch_dir}/leaks"
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = spark.createDataFrame([(None, f"{a} {item}"), (None, b), (5, f"{c} {item}"), (5, d)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, rows, root)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, b), (5, d)], key=str)
