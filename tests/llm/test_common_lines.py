"""Line removal against plain counting."""

import hashlib
import re
from collections import Counter

import pytest

from tests.conftest import data_dir
from tracelake.llm import lines
from tracelake.llm.tables import read_corpus
from tracelake.sources.scratch import new_work_dir


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain_removal(texts, min_documents=10, min_chars=1):
    split = [(text or "").split("\n") for text in texts]
    documents = Counter(k for own in split for k in {key(line) for line in own} if len(k) >= min_chars)
    kept = [[line for line in own if documents[key(line)] < min_documents] for own in split]
    return [("\n".join(k), len(own), len(own) - len(k)) for own, k in zip(split, kept)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_lines_match_plain_counting(spark, size):
    rows = read_corpus(spark, data_dir(size), "documents").select("doc_id", "text").collect()
    want = plain_removal([r["text"] for r in rows])
    assert sum(dropped for _, _, dropped in want) > 0
    got = {tuple(r) for r in lines.documents_without_common_lines(spark, data_dir(size)).collect()}
    assert got == {(r["doc_id"], n, d, hashlib.sha256(t.encode()).hexdigest()) for r, (t, n, d) in zip(rows, want)}


def test_lines_of_odd_documents(spark, odd_documents, no_documents):
    same = " \tÀ Same LINE\r\nown {}\n\n"
    made_up = [(n, same.format(n)) for n in range(4)] + [(None, same), (1, "À same line\x0b"), (1, "à same line")]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id bigint, text string"))
    rows = documents.collect()
    for min_documents, min_chars in ((2, 1), (6, 1), (6, 12), (1, 1)):
        got = lines.drop_common_lines(documents, min_documents, min_chars, batches=3).collect()
        want = plain_removal([r["text"] for r in rows], min_documents, min_chars)
        assert Counter(tuple(r) for r in got) == Counter((r["doc_id"], *w) for r, w in zip(rows, want))
    assert lines.drop_common_lines(no_documents).count() == 0


def test_runs_are_merged_and_stay_sorted(spark):
    runs = lines.LineRuns(spark, new_work_dir(spark, "test-runs"), min_documents=3)
    for batch in range(7):
        texts = [(f"every\nbatch {batch // 2}\nonly {batch}",), ("every",)]
        runs.add(spark.createDataFrame(texts, "text string"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    # Four, two and one batches.  "every" is known as common after two and is not counted again.
    by_run = [[r["line"] for r in runs.read([path]).coalesce(1).collect()] for path in runs.runs]
    assert sorted(map(len, by_run)) == [2, 3, 7]
    every = spark.range(1).select(lines.line_hashes(lines.F.lit("EVERY "))).first()[0]
    assert [r["line"] for r in runs.common().collect()] == every
