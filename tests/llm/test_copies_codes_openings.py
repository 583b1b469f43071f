"""Exact copies, vector codes and shared openings against brute force, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetlake.llm import conversation_trie, exact_duplicates, vector_codes

DOCS = "doc_id long, text string, digest string, rank int, best string"


def copied_texts():
    rng = random.Random(1)
    texts = ["", None, "one of a kind", "É é", "é É", "aİ", "x" * 100_000, *(f"Text {i}" for i in range(40))]
    rows = []
    for i in range(600):
        text = "the most common text" if i % 3 == 0 else rng.choice(texts)
        rows.append((i if i % 50 else None, text.upper() if text and i % 2 and text.isascii() else text, "d", 1, "b"))
    return rows + [rows[-1], rows[-3], rows[-3]]


@pytest.mark.parametrize("size", [2, 10_000])
def test_copies_equal_plain_grouping(spark, size):
    rows = copied_texts()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(doc_id)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = exact_duplicates.mark_copies(docs, size).collect()
    assert len(found) == len(rows)
    for digest, ids in groups.items():
        mine = [r for r in found if r.digest == digest]
        best = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in mine)
        assert {(r.keep_id, r.group_size) for r in mine} == {(best, len(ids))}
        assert [r.doc_id for r in mine if r.kept] == [best]
    left = exact_duplicates.drop_copies(docs, size)
    assert left.columns == docs.columns
    assert sorted(hashlib.sha256((r.text or "").encode().lower()).digest() for r in left.collect()) == sorted(groups)


def test_summaries_name_all_frequent_digests(spark):
    rng = random.Random(2)
    values = [bytes([min(255, int(rng.expovariate(0.1)))]) for _ in range(5000)]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "digest binary, rank int").repartition(7)
    for size in (3, 20):
        groups = {bytes(r.digest): (r.copies, r.best) for r in exact_duplicates.frequent_groups(rows, size).collect()}
        assert len(groups) <= size
        for v in set(values):
            if values.count(v) > 2 * len(values) / (size + 1):
                assert v in groups
        assert all(groups[v] == (values.count(v), max(i for i, x in enumerate(values) if x == v)) for v in groups)


def test_copies_of_nothing(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert exact_duplicates.mark_copies(nothing).count() == exact_duplicates.drop_copies(nothing).count() == 0


def plain_codes(vectors, entries, rounds):
    """Product quantization as plain loops over Python's whole numbers."""
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // 4
    parts = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(4)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in ids[:entries]] for p in range(4)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(4):
            groups = defaultdict(list)
            for i in ids:
                groups[nearest(p, parts[i][p])[1]].append(parts[i][p])
            for k, members in groups.items():
                books[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    found = {i: [nearest(p, parts[i][p]) for p in range(4)] for i in ids}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("size", [4, 12, 64])
def test_codes_equal_plain_loops(spark, size):
    rng = np.random.default_rng(size)
    vectors = np.round(rng.standard_normal((300, size)), 1).astype(np.float32)
    vectors[40:60] = vectors[3]
    rows = [(i * 3, v.tolist(), i % 4 or None) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [1.0, None] * (size // 2), 1), (-3, [float("nan")] * size, 2), (-4, [float("inf")] * size, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(4)
    whole = {i * 3: [int(np.floor(np.float64(x) * 1024)) for x in v] for i, v in enumerate(vectors)}
    books, codes = plain_codes(whole, 16, 3)
    packed = vector_codes.whole_numbers(table)
    learned = vector_codes.learn_codebooks(packed, 16, 3)
    assert learned.tolist() == [[list(e) for e in b] for b in books]
    found = vector_codes.encode(packed, learned).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == codes
    near = vector_codes.decode(found[0].code, learned) * 1024
    assert ((near - np.array(whole[found[0].vec_id])) ** 2).sum() == found[0].error


def test_transform_keeps_distances_and_orders_sign_changes():
    a, b = np.random.default_rng(1).integers(-9999, 9999, (2, 50, 13))
    s, t = vector_codes.walsh_hadamard(a), vector_codes.walsh_hadamard(b)
    assert (((s - t) ** 2).sum(axis=1) == 16 * ((a - b) ** 2).sum(axis=1)).all()
    rows = vector_codes.walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert (np.diff(rows) != 0).sum(axis=1).tolist() == list(range(16))


def test_codes_of_few_short_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    nothing = vector_codes.whole_numbers(spark.createDataFrame([], schema))
    assert vector_codes.encode(nothing, vector_codes.learn_codebooks(nothing)).count() == 0
    rows = vector_codes.whole_numbers(spark.createDataFrame(
        [(None, [], None), (1, [0.5], "a"), (2, [1e300, -1e300, 0.0, 1.0, 2.0], "a"), (2, [0.5], "b")], schema))
    found = vector_codes.encode(rows, vector_codes.learn_codebooks(rows)).collect()
    assert len(found) == 4 and all(r.error == 0 for r in found)


def made_up_conversations():
    rng = random.Random(4)
    turns = []
    for c in range(80):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 30])
        said = [("user" if i % 2 else None, "hello" if i < 8 and c % 3 else rng.choice(["yes", "no", None, "ü"]))
                for i in range(length)]
        turns += [(c, None if i == 0 else i, role, text, 1) for i, (role, text) in enumerate(said)]
    # Many copies of one conversation, one more row than a piece of ids holds.
    turns += [(c, i, "user", f"copy {i}", 1) for c in range(100, 140) for i in range(2)]
    rng.shuffle(turns)
    return turns


def plain_tree(turns, ids):
    said = {c: [] for c in ids}
    for c, turn, role, text, *_ in sorted(turns, key=lambda t: (t[0], -1 if t[1] is None else t[1])):
        said[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns_ in sorted(said.items()):
        for d in range(len(turns_) + 1):
            members[tuple(turns_[:d])].append(c)
    rows = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in own if len(said[c]) == len(node))
        rows[own[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return rows


def test_tree_of_openings_equals_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 7)
    turns = made_up_conversations()
    table = spark.createDataFrame(turns + [(None, 1, "user", "no conversation", 1)],
                                  "conv_id long, turn long, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in [-5, 3, 3, 99, None]], "conv_id long")
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_trie.prefix_tree(table, ids).collect()}
    assert found == plain_tree(turns, {t[0] for t in turns} | {-5, 3, 99})
    assert conversation_trie.prefix_tree(table.limit(0)).count() == 0
