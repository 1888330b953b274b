"""Operators that compare documents with each other, brute force beside them."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tracelake.llm import components, licenses, neighbours, packing, simhash, substrings, urls
from tracelake.llm.tables import read_corpus


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(90, 50), (50, 90), (70, 90), (5, 5)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 70: 50, 90: 50}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    documents = read_corpus(spark, data_dir("odd"), "documents").select("doc_id", "text")
    texts = dict(documents.collect())
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    values = np.array(list(prints.values()), np.uint64)
    ids = list(prints)
    i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    root = smallest_reachable(ids, {(ids[a], ids[b]) for a, b in zip(i, j) if a < b})
    rows = simhash.document_groups(spark, data_dir("odd")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        d: (f"{prints[d]:016x}", root[d]) for d in ids
    }


def test_large_blocks_are_split_without_losing_links(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**62, 20)
    values = {int(b) ^ (1 << int(random.integers(60))) ^ (1 << int(random.integers(60))) for b in base for _ in range(40)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = simhash.link_fingerprints(prints, block_rows=16)
    found = dict(components.connected_components(links).collect())
    close = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    root = smallest_reachable(values, close)
    assert {v: found.get(v, v) for v in values} == root


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[5] == 4 and group[None] is None
    assert simhash.near_duplicates(no_documents).count() == 0


def plain_removal(texts):
    words = {d: re.findall(r"[^\x20\x09-\x0d]+", t or "") for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][i : i + 13]), d)
    kept = {}
    for d, w in words.items():
        gone = {k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d for k in range(i, i + 13)}
        kept[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return kept


@pytest.mark.parametrize("parts_bytes", [substrings.PART_BYTES, 200_000])
def test_repeated_passages(spark, monkeypatch, parts_bytes):
    monkeypatch.setattr(substrings, "PART_BYTES", parts_bytes)
    texts = dict(read_corpus(spark, data_dir("odd"), "documents").select("doc_id", "text").collect())
    want = plain_removal(texts)
    rows = substrings.document_passages(spark, data_dir("odd")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == {
        d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in want.items()
    }
    assert sum(gone for _, gone, _ in want.values()) > 0


def test_passages_of_every_alignment(spark):
    words = [f"w{i}" for i in range(13)]
    texts = {d: " ".join([f"a{d}_{i}" for i in range(d)] + words + ["end"]) for d in range(30)}
    rows = substrings.remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {d: 0 if d == 0 else 13 + (d > 0) for d in texts}


def test_passages_of_odd_rows(odd_documents, no_documents):
    rows = substrings.remove_repeated_passages(odd_documents).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(9))
    assert substrings.remove_repeated_passages(no_documents).count() == 0


def check_packing(rows, capacity):
    used = defaultdict(list)
    for r in rows:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(used)


def plain_pieces(text, tokenizer, capacity):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    parts = [(start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)]
    return [(n, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for n, (start, part) in enumerate(parts)]


def test_packing_documents(spark):
    rows = packing.packed_documents(spark, data_dir("sf0.01")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = read_corpus(spark, data_dir("sf0.01"), "documents").select("doc_id", "text").collect()
    want = {(d, *piece) for d, t in texts for piece in plain_pieces(t, tokenizer, packing.CAPACITY)}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    sequences = check_packing(rows, packing.CAPACITY)
    assert sequences <= 1.01 * sum(length for *_, length, _ in want) / packing.CAPACITY + 1


def test_packing_odd_rows(odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack_documents(odd_documents, path, capacity=100).collect()
    assert sum(r["piece"] == 0 for r in rows) == odd_documents.count()
    check_packing(rows, 100)
    assert packing.pack_documents(no_documents, path).count() == 0


@pytest.mark.parametrize("text", ["It's <|endoftext|>x ΟΔΟΣ's", "e\u0301te\u0301 ÀÉ\u00a0b\x1cc\td\r\n9,99€ _x_", "日本語\u3000テキスト İI", "\x85 ½²x ªµß\xad\xa0\x7f \x01 Ñ’s"])
def test_words_encode_like_the_whole_text(text):
    encoder = packing.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_passages_of_a_repeated_doc_id(spark):
    long = " ".join(f"w{n}" for n in range(60))
    texts = spark.createDataFrame([(2, long), (3, long), (3, "a b")], "doc_id bigint, text string").coalesce(1)
    rows = substrings.remove_repeated_passages(texts).collect()
    assert sorted(map(tuple, rows)) == [(2, 60, 0, long), (3, 2, 0, "a b")]


def plain_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_license_phrases(spark, odd_documents):
    made_up = [(1, "Under the MIT License, under the mit license"), (2, "CC BY-NC 4.0; cc_by nc"), (3, None)]
    for documents in (
        read_corpus(spark, data_dir("sf0.01"), "documents").select("doc_id", "text"),
        spark.createDataFrame(made_up, "doc_id bigint, text string"),
        odd_documents.where("doc_id <> 4"),
    ):
        texts = {r["doc_id"]: r["text"] for r in documents.collect()}
        rows = {r["doc_id"]: r for r in licenses.scan_licenses(documents).collect()}
        assert {d: tuple(r)[1:6] for d, r in rows.items()} == {d: plain_licenses(t) for d, t in texts.items()}
        assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows.values())


def test_notices_with_changed_words(spark):
    words = licenses.NOTICES["bsd"][0].split()
    changed = " ".join(words[:12] + ["indeed"] + words[12:])
    rows = licenses.scan_licenses(
        spark.createDataFrame([(1, changed), (2, " ".join(words[:6])), (3, " ".join(sorted(words)))], "doc_id bigint, text string")
    ).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {1: "bsd", 2: "", 3: ""}


def test_customary_gpl_notice(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
        "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or any later version."
    )
    texts = [(n, notice.format(kind)) for n, kind in enumerate(["", "Lesser ", "Affero "])]
    rows = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {0: "gpl", 1: "", 2: ""}


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rules in urls.URL_RULES.items():
        for rule in rules:
            domain, _, start = rule.partition("/")
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_page_verdicts(spark):
    odd = [None, "", "no scheme", "http://", "HTTP://A.NET/x", "http://net/", "http://xnet/", "http://example.com/de/1?://b.net/",
           "http://example.org/fr/", "http://example.net/en", "http://a.example.net/en/#", "x://y.net", "x://.net/", "a://b://c.net/"]
    made_up = spark.createDataFrame(list(enumerate(odd)), "page_id bigint, url string")
    for pages in (made_up, read_corpus(spark, data_dir("sf0.01"), "pages").select("page_id", "url")):
        rows = urls.judge_urls(pages, urls.URL_RULES).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == {r[0]: plain_verdict(r[1]) for r in pages.collect()}


def test_cascade_is_exact_for_its_universe(spark, monkeypatch):
    monkeypatch.setattr(urls, "BITS_PER_KEY", 2)  # many false positives, so several levels
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.build_cascade(universe.where("key % 10 = 3"), universe)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.contains(F.col("key")) != (F.col("key") % 10 == 3))
    assert wrong.count() == 0


def test_neighbours_match_brute_force(spark):
    rows = read_corpus(spark, data_dir("sf0.1"), "embeddings").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    found = defaultdict(list)
    for r in neighbours.embedding_neighbours(spark, data_dir("sf0.1")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = total = 0
    for q in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == q][0]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:20]
        assert len(found[q]) == 20
        assert all(abs(s - scores[ids == i][0]) < 1e-12 for i, s in found[q])
        hits += len({ids[k] for k in order} & {i for i, _ in found[q]})
        total += 20
    assert hits / total > 0.9


def test_neighbours_of_odd_vectors(spark):
    same = [(i, [1.0, 2.0]) for i in range(30)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [1.0, None]), (103, [float("nan"), 1.0]), (104, [1.0]), (105, []), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(same + odd, "vec_id bigint, embedding array<float>")
    rows = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 5 OR vec_id > 99"), k=20).orderBy("rank").collect()
    assert [r["vec_id"] for r in rows] == [i for i in range(21) if i != 5]
    assert {r["score"] for r in rows} == {5.0} and [r["rank"] for r in rows] == list(range(1, 21))
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors).count() == 0
