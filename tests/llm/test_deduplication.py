"""Duplicate removal against plain, exhaustive versions."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import ODD, documents, prose
from wearline.llm import decontaminate, exact_dedup, near_dedup, substring_dedup
from wearline.llm.grouping import connected_groups
from wearline.llm.words import hash_texts, word_hashes


def edited(text, n, seed):
    words, pick = text.split(), random.Random(seed)
    for place in pick.sample(range(len(words)), n):
        words[place] = f"edit{seed}x{place}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, other = prose(1, 120), prose(2, 60)
    hot = [edited(base, k % 9, k) for k in range(60)]
    return [*ODD, *hot, base, base, base.upper(), other, f"{other} end", f"{prose(3, 30)} {other}", f"{base} {prose(4, 90)}"]


def test_word_hashes_tell_words_apart():
    words = [b"a", b"a" * 8, b"a" * 9, b"a" * 300, b"a" * 301, "é".encode(), b"b\x00"]
    assert len(set(word_hashes(b" ".join(words)).tolist())) == len(words)
    alone = [word_hashes(word)[0] for word in words]
    assert word_hashes(b"\n ".join(words)).tolist() == alone
    assert [len(x) for x in hash_texts([b"", b"a b", b" ", b"c"])] == [0, 2, 0, 1]


def test_groups_follow_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 99), (100, 100), (99, 101)]
    found = {r["item"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {100: 99, 101: 99}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))})
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        for a in range(len(texts)):
            for b in range(len(texts)):
                shared = len(sets[a] & sets[b])
                if shared and 5 * shared >= 4 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = sorted(tuple(r) for r in near_dedup.near_duplicates(documents(spark, texts), shingle_words=4).collect())
    assert found == [(k + 1, len(sets[k]), root[k] + 1, root[k] == k) for k in range(len(texts))]


def test_signatures_estimate_similarity():
    pick = np.random.default_rng(5)
    agree = []
    for _ in range(300):
        union = pick.integers(0, 2**63, 50).astype(np.uint64)
        agree.append((near_dedup.signature(union[:45]) == near_dedup.signature(union[5:])).mean())
    assert abs(np.mean(agree) - 0.8) < 0.01


def test_repeated_passages_match_a_scan(spark, texts):
    seen, expected = set(), []
    for k, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        expected.append((k, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    # blocks of 256 ids: the second copy of the table meets the first across blocks
    docs = documents(spark, texts)
    found = substring_dedup.without_repeats(docs, window=20).select("doc_id", "n_words", "n_removed", "text")
    assert sorted(tuple(r) for r in found.collect()) == expected
    later = docs.selectExpr("doc_id + 1000 as doc_id", "text")
    both = substring_dedup.without_repeats(docs.select("doc_id", "text").union(later), window=20).where("doc_id > 1000")
    assert all(r["n_removed"] == (r["n_words"] if r["n_words"] >= 20 else 0) for r in both.collect())


def test_exact_duplicates_match_a_dictionary(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 3)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    found = sorted(tuple(r) for r in exact_dedup.duplicates(documents(spark, texts)).collect())
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in plain]
    assert found == [(k + 1, plain.index(x) + 1, plain.count(x), plain.index(x) == k, digests[k]) for k, x in enumerate(plain)]


def test_texts_that_share_a_key_are_compared_by_their_bytes(spark, monkeypatch):
    # every text falls on one key, and ids are missing or repeated
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda text: F.length(text) * 0 + F.lit(7).cast("long"))
    rows = [(1, "a"), (2, "b"), (3, "a"), (3, "c"), (None, "b"), (None, "d")]
    found = exact_dedup.duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size")
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([(1, 1, 2), (2, 2, 2), (3, 1, 2), (3, 3, 1), (None, 2, 2), (None, None, 1)], key=str)


def test_contamination_counts_covered_words(spark):
    item = prose(9, 30)
    texts = [*ODD, f"{prose(10, 50)}; {item.upper()}! {prose(11, 20)}", " ".join(item.split()[:12]), f"{prose(12, 900)} {' '.join(item.split()[3:16])}"]
    items = spark.createDataFrame([(1, item), (2, "word"), (3, None), (4, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"], r["contaminated"]) for r in decontaminate.contamination(documents(spark, texts), items).collect()}
    assert found[4] == found[5] == (1, ["2"], True)
    assert found[9] == (30, ["1", "4"], True)
    assert found[10] == (0, [], False)
    assert found[11] == (13, ["1", "4"], False)
    assert [found[k] for k in (1, 2, 3, 6, 7, 8)] == [(0, [], False)] * 6


def test_contamination_is_reported_row_by_row_for_any_number_of_items(spark, monkeypatch):
    first, second = prose(21, 20), prose(22, 20)
    docs = documents(spark, [first, second, f"{first} {second}", prose(23, 30)]).withColumn("doc_id", F.expr("if(doc_id < 3, null, 3L)"))
    items = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string")
    expected = [(3, 0, []), (3, 40, ["1", "2"]), (None, 20, ["1"]), (None, 20, ["2"])]
    for words in (decontaminate.BLOCK_WORDS, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", words)
        found = [(r["doc_id"], r["n_hit"], r["items"]) for r in decontaminate.contamination(docs, items).collect()]
        assert sorted(found, key=str) == expected


def test_proximity_search_allows_moved_words(spark):
    docs = documents(spark, ["one two extra three four", "four one"])
    wanted = decontaminate.phrases([("q", b"one two three four")], 13)
    texts = docs.selectExpr("doc_id", "cast(text as binary) as data")
    index = decontaminate.build_index(texts, wanted.terms, gap=13)
    assert [r["items"] for r in decontaminate.search(index, wanted).orderBy("doc_id").collect()] == [[], []]
    assert [r["items"] for r in decontaminate.search(index, wanted, slack=1).orderBy("doc_id").collect()] == [["q"], []]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.near_duplicates(none).count() == 0
    assert exact_dedup.duplicates(none).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(documents(spark, ["x"]), items).first()["n_hit"] == 0
