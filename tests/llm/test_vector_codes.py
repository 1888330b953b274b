"""Vector codes against plain k-means with every distance computed."""

import hashlib

import numpy as np

from tests.conftest import data_dir
from tracelake.llm import codes
from tracelake.llm.tables import read_corpus


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = sorted((i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    whole = np.floor(np.array([v for _, v in rows], float) * 4096).astype(np.int64)
    split = np.split(whole, parts, axis=1)
    books = [part[:entries].copy() for part in split]

    def nearest(part, book):
        apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        for part, book in zip(split, books):
            best, _ = nearest(part, book)
            for k in set(best.tolist()):
                book[k] = part[best == k].sum(axis=0) // (best == k).sum()
    found = [nearest(part, book) for part, book in zip(split, books)]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return {
        i: ("".join(f"{best[n]:02x}" for best, _ in found), int(sum(d[n] for _, d in found))) for n, (i, _) in enumerate(rows)
    }, digest


def test_codes_match_plain_k_means(spark):
    rows = read_corpus(spark, data_dir("sf0.1"), "embeddings").select("vec_id", "embedding", "label").collect()
    want, digest = plain_codes([(r[0], r[1]) for r in rows])
    got = codes.embedding_codes(spark, data_dir("sf0.1")).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert {r["codebooks_sha256"] for r in got} == {digest}
    label = {r["vec_id"]: r["label"] for r in rows}
    totals = {}
    for i, (_, error) in want.items():
        totals[label[i]] = totals.get(label[i], 0) + error
    assert all(r["label_error"] == totals[label[r["vec_id"]]] for r in got)


def test_search_finds_the_first_of_equal_entries():
    random = np.random.default_rng(5)
    entries = random.integers(-3, 3, (16, 2))  # many equal entries and equal distances
    parts = random.integers(-4, 4, (500, 2))
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, distance = codes.nearest_entries(parts, entries)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_of_odd_vectors(spark):
    # Made up: few vectors, copies, other lengths, huge components, and what cannot be encoded.
    good = [(1, [0.5] * 9), (2, [0.5] * 9), (2, [0.25] * 3), (3, []), (None, [1.0]), (4, [1e30, -1e30])]
    bad = [(5, None), (6, [1.0, None]), (7, [float("nan")]), (8, [float("inf"), 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in good + bad], "vec_id bigint, embedding array<double>, code string")
    coded, books = codes.compress_vectors(vectors)
    rows = coded.collect()
    assert sorted(r["vec_id"] or 0 for r in rows) == [0, 1, 2, 2, 3, 4] and coded.columns == ["vec_id", "embedding", "code", "error"]
    assert books.width == 16 and {len(r["code"]) for r in rows} == {16} and {r["error"] for r in rows} == {0}
    nothing, books = codes.compress_vectors(vectors.where("vec_id > 4"))
    assert nothing.count() == 0 and books is None
