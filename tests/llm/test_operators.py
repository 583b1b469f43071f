"""Text and vector operators against brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import (byte_pairs, fingerprints, line_dedup, mixing, near_duplicates, nearest,
                           ngram_scoring, sequence_files, surrogates, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_docs():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = "this made up line stands in a good many of the documents"
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 80))
        rows.append((i, " ".join(words) + (f"\n {shared.upper() if i % 2 else shared}\t\nend" if i % 3 == 0 else "")))
    base = rng.choices(vocabulary, k=90)
    for i in range(60, 80):  # near copies in a chain
        base = base[1:] + [rng.choice(vocabulary)]
        rows.append((i, " ".join(base)))
    rows += [(80, None), (81, ""), (82, "  \n "), (83, "Über den Wolken 中文字 ’s 1234   x"), (84, rows[3][1]),
             (85, "a" * 300)]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", 0) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, nothing):
    texts = {r.doc_id: near_duplicates.shingles(r.text or "") for r in docs.collect()}
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(np.intersect1d(texts[a], texts[b]))
                if common and 100 * common >= 75 * (len(texts[a]) + len(texts[b]) - common):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in texts):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: (len(texts[i]), label[i]) for i in texts}
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 4, 7, 12, 30, 100, 700):
        for _ in range(40):
            gone = int(n * rng.uniform(0, 0.25))
            pool = np.unique(rng.integers(0, 2**63, 2 * n + 2).astype(np.uint64))[:n + n // 4]
            rng.shuffle(pool)
            a, b = np.sort(pool[:n]), np.sort(pool[gone:gone + n])
            common = len(np.intersect1d(a, b))
            if 100 * common >= 75 * (len(a) + len(b) - common):
                for often in (pool[:0], np.sort(pool[n // 3:]), np.sort(pool)):
                    assert np.intersect1d(near_duplicates.keys(a, often)[0], near_duplicates.keys(b, often)[0]).size


def test_documents_that_share_a_passage_do_not_meet_in_pairs(spark):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(90)) + " " + passage) for i in range(1200)]
    table = spark.createDataFrame(texts, "id long, text string")
    described = near_duplicates.describe(table.withColumnRenamed("id", "doc_id"))
    common = near_duplicates.common_shingles(described)
    assert set(near_duplicates.shingles(passage)) <= set(common)
    assert near_duplicates.shared_keys(table, common, 1200 * 136).count() < 1200


def test_large_sets_with_a_shared_passage_are_ruled_out_by_their_sketches():
    pool = np.unique(np.random.default_rng(5).integers(0, 2**63, 9000).astype(np.uint64))
    np.random.default_rng(6).shuffle(pool)
    for n in (1000, 1030, 4000):
        first, half, linked = pool[:n], pool[n // 2:n + n // 2], pool[n // 10:n + n // 25]
        wide = [near_duplicates.wide_sketch(s) for s in (first, half, linked)]
        assert 175 * near_duplicates.differing_bits(wide[0], wide[1]) > 25 * 2 * n
        assert 175 * near_duplicates.differing_bits(wide[0], wide[2]) <= 25 * (n + len(linked))


def test_only_texts_of_likely_pairs_are_moved(spark, monkeypatch):
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(2000))
    texts = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(2200)) + " " + passage) for i in range(12)]
    texts.append((12, texts[3][1] + " and a few more words"))
    pairs, landed = [], near_duplicates.landed

    def recorded(df):
        out = landed(df)
        if out.columns == ["a", "b"]:
            pairs.append({tuple(sorted(r)) for r in out.collect()})
        return out

    monkeypatch.setattr(near_duplicates, "landed", recorded)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i in range(12)} | {12: 3}
    # Each search ends with the likely pairs and those of them that are linked.
    assert {(3, 12)} in pairs and sum(len(p) > 1 for p in pairs) <= 2


def test_lines_in_many_documents_stay_in_the_last(docs, nothing):
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    holders = rows_with_line(docs)
    for i in holders:
        assert rows[i]._lines == 3 and rows[i]._dropped == int(i != max(holders))
    assert rows[80].text is None and rows[80]._lines == 1
    assert rows[82].text == "  \n " and rows[82]._dropped == 0
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def rows_with_line(docs):
    return [r.doc_id for r in docs.where(F.lower("text").contains("this made up line")).collect()]


def test_mix_meets_targets_and_limits(docs, nothing):
    rows = mixing.plan_mix(docs, shards=3).select("doc_id", "source", "_mix.*").collect()
    assert len(rows) == docs.count()
    total = sum(r.size for r in rows)
    by_source = {r.source: r for r in rows}
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    for source, one in by_source.items():
        own = [r for r in rows if r.source == source]
        taken = sum(r.size * len(r.shards) for r in own)
        assert one.target <= 3 * one.source_size + 1e-6
        assert one.target - max(r.size for r in own) <= taken <= one.target + 0.5
    assert all(len(r.shards) <= 3 and set(r.shards) <= {0, 1, 2} for r in rows)
    mixed = mixing.mix(docs, shards=3)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)
    assert mixing.mix(nothing, shards=3).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(200)]
    rows += [(i, rows[10][1]) for i in range(200, 230)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") % 10 == 0).collect()
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for query in range(0, 230, 10):
        scores = np.round(units @ units[query], 12)
        best = [i for i in np.lexsort((np.arange(230), -scores)) if i != query][:5]
        got = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert got == list(enumerate(best, 1))


def test_nearest_are_found_in_a_full_block(spark):
    units = nearest.unit(np.random.default_rng(4).standard_normal((nearest.BLOCK_ROWS, 64)))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(units)), "embedding": list(units)}))
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(table, F.col("vec_id") % 250 == 0).collect()}
    asked = np.arange(0, len(units), 250)
    scores = units[asked] @ units.T
    scores[np.arange(len(asked)), asked] = -2
    best = {(int(q), int(i)) for q, row in zip(asked, np.argpartition(-scores, 5, axis=1)[:, :5]) for i in row}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_fingerprints_recover_the_likeness():
    rng = random.Random(1)
    for n in (0, 1, 5, 40, 900):
        a = {f"clause {rng.getrandbits(60)}" for _ in range(n)}
        b = set(list(a)[n // 3:]) | {f"other {rng.getrandbits(60)}" for _ in range(n // 5)}
        x, y = (fingerprints.Fingerprint(". ".join(s)) for s in (a, b))
        assert x.likeness(y) == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert x.likeness(x) == 1.0


def test_versions_follow_the_next_document(docs, nothing):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_versions(docs).collect()}
    for i, following in zip(order, order[1:] + order[:1]):
        cut = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - cut] + texts[following][:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compare_versions(nothing).count() == 0


def test_surrogates_keep_type_form_and_identity(spark):
    # These entities are made up.
    rows = [(1, "Mail Ann.Lee7@mail.example.com or +1 (377) 555-0271, Frau Petra Weber!"),
            (2, "ANN.LEE7@MAIL.EXAMPLE.COM, +1 377-555-0271; 10.20.30.40 and 4952 9359 0025 3052"), (3, None), (4, "none")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table, "key").collect()}
    one, two = found[1].text, found[2].text
    assert found[1].n_replaced == 3 and found[2].n_replaced == 4
    mail = one.split()[1]
    assert mail.endswith(".com") and mail.upper() == two.split(",")[0] and "ann.lee7" not in one.lower()
    digits = ["".join(c for c in part if c.isdigit()) for part in (one.split("+1")[1].split(",")[0], two.split("+1")[1].split(";")[0])]
    assert digits[0] == digits[1] != "3775550271"
    assert "Frau " in one and "Petra" not in one and one.endswith("r!")
    assert found[3].text is None and found[4].text == "none" and found[4].n_replaced == 0


def test_every_entity_gets_a_surrogate_of_its_own(spark):
    # These names and addresses are made up.
    names = ["Öz", "An", "En", "In", "On", "Un", "Çelik", "Ђорђе", "Ώρα"]
    mails = ["δοκιμή@παράδειγμα.gr", "用户@例子.cn", "é@é.fr", "ひと@れい.jp", "मन@घर.in", "ნინო@სახლი.ge"]
    table = spark.createDataFrame([("name", n) for n in names] + [("email", m) for m in mails], "kind string, canonical string")
    found = {r.canonical: r.surrogate for r in surrogates.surrogate_table(table, "key").collect()}
    assert set(found) == {*names, *mails} and len(set(found.values())) == len(found)
    assert not set(found.values()) & set(found)
    for old, new in found.items():
        assert new[-1] == old[-1]
    for mail in mails:
        local, new = mail.split("@")[0], found[mail].split("@")[0]
        assert new.isalpha() and len(new) >= len(local) and found[mail].endswith(mail[mail.rindex("."):])


def test_entities_in_other_forms_and_later_mentions(spark):
    # These people, numbers and addresses are made up.
    rows = ["Frau Petra Weber called. Weber and Prof. Dr. Weber met Petra; Weberei and Montag stay.",
            "+14155550123 or +1 (415) 555-0123.", "01 23 45 67 89, +33 1 23 45 67 89, +33123456789", "3782 822463 10005",
            "From 2001:db8::ff00:42:8329 and 2001:0db8:0:0:0:ff00:42:8329, ::ffff:10.1.2.3.", "std::vector at 12:30:45"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table, "key").collect()}
    assert [found[i].n_replaced for i in range(6)] == [4, 2, 3, 1, 3, 0]
    words = found[0].text.replace(".", "").replace(";", "").split()
    assert words[0] == "Frau" and words[1] == words[10] != "Petra" and words[2] == words[4] == words[8]
    assert found[0].text.endswith("; Weberei and Montag stay.") and "Weber " not in found[0].text
    for i, size in ((1, 10), (2, 9)):
        numbers = re.findall(r"\+?\d[\d ()-]+\d", found[i].text)
        assert len({re.sub(r"\D", "", n)[-size:] for n in numbers}) == 1 and not {*numbers} & {*re.findall(r"\+?\d[\d ()-]+\d", rows[i])}
    assert re.fullmatch(r"\d{4} \d{6} \d{5}", found[3].text) and found[3].text != rows[3]
    assert "2001:" not in found[4].text and "10.1.2.3" not in found[4].text and found[5].text == rows[5]


def test_byte_pairs_equal_the_public_encoder(docs, nothing):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(ranks)
    odd = ["a\x1c\x1f b\x85\u200b\u3000  c", "\n\n  \t x'll I'VE ١٢³ 👩‍👩‍👧  ", "<|endoftext|>", " " * 999 + "e\u0301"]
    table = docs.select("text").union(docs.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    for r in table.select("text", pairs.encode("text").alias("ids"), pairs.round_trip("text").alias("both")).collect():
        assert r.ids == public.encode_ordinary(r.text or "")
        assert np.frombuffer(r.both.ids, "<u4").tolist() == r.ids
        assert bytes(r.both.decoded) == (r.text or "").encode()
    assert nothing.select(pairs.encode("text")).count() == 0


def test_a_word_of_a_million_letters_is_folded():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pairs, word = byte_pairs.BytePairs(ranks), "".join(random.Random(2).choices("abcdefgh", k=10**6))
    assert pairs.decoder()(pairs.encoder()(word)) == word.encode()


def test_ids_of_a_large_batch_leave_in_small_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_pairs.F, "arrow_udf", lambda run, _: lambda column: run)
    monkeypatch.setattr(byte_pairs.F, "col", str)
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for run in (byte_pairs.BytePairs(ranks).encode("text"), byte_pairs.BytePairs(ranks).round_trip("text")):
        sizes = [len(part) for part in run(iter([pa.array(["some words"] * 1000)]))]
        assert sum(sizes) == 1000 and max(sizes) <= 100


def test_sequence_files_hold_every_token(docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        text = f.read()
    files = sequence_files.write_sequences(docs, str(tmp_path / "a"), text, length=16)
    found = {r.doc_id: r for r in sequence_files.read_documents(files, str(tmp_path / "a")).collect()}
    tokenizer, start = Tokenizer.from_str(text), 0
    for i, t in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = tokenizer.encode(t, add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_sequence_files_take_little_more_than_two_bytes_a_token(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        text = f.read()
    rows = spark.createDataFrame([(i, f"{i} small words " * 2000) for i in range(20)], "doc_id long, text string")
    (file,) = sequence_files.write_sequences(rows.coalesce(1), str(tmp_path / "a"), text).collect()
    assert os.path.getsize(file.path) < 2.3 * file.n_tokens


def backoff_model(texts):
    """``p(word, *context)`` by plain counting, and all words."""
    counts = Counter()
    for text in texts:
        marked = ["", *text, ""]
        counts.update((w,) for w in marked[1:])
        counts.update(zip(marked, marked[1:]))
        counts.update(zip(marked, marked[1:], marked[2:]))
    words = [g[0] for g in counts if len(g) == 1]
    after = defaultdict(list)
    for gram, n in counts.items():
        if len(gram) > 1 and n >= 2:
            after[gram[:-1]].append(gram[-1])
    total = sum(counts[w,] for w in words) + 0.1 * (len(words) + 1)

    @cache
    def failure(context):
        kept = after[context]
        return (1 - sum(p(w, *context) for w in kept)) / (1 - sum(p(w, *context[1:]) for w in kept))

    @cache
    def p(word, *context):
        if not context:
            return (counts[word,] + 0.1) / total
        if counts[*context, word] >= 2:
            return (counts[*context, word] - 0.75) / counts[context]
        return failure(context) * p(word, *context[1:])

    return p, words


def test_scores_equal_a_backoff_model_that_sums_to_one(docs, nothing):
    texts = {r.doc_id: [w.decode() for w in ngram_scoring.words_of((r.text or "").encode())] for r in docs.collect()}
    p, words = backoff_model([t for i, t in texts.items() if i % 2 == 0])
    for context in [(), ("",), ("", "w7"), *zip(texts[60], texts[60][1:])]:
        assert sum(p(w, *context) for w in words) + p("never seen", *context) == pytest.approx(1, abs=1e-6)
    scored = ngram_scoring.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(scored) == len(texts)
    for r in scored:
        marked = ["", *texts[r.doc_id], ""]
        expected = sum(math.log10(p(marked[i], *marked[max(0, i - 2):i])) for i in range(1, len(marked)))
        assert r.score == pytest.approx(expected, abs=1e-6)
        assert r.base_score == pytest.approx(sum(math.log10(p(w)) for w in marked[1:]), abs=1e-6)
        assert r.n_tokens == len(marked) - 1 and r.n_known == sum(w in words for w in marked[1:])
    assert ngram_scoring.score_texts(nothing, F.lit(True)).count() == 0


def test_rare_word_pairs_count_in_a_large_corpus(spark):
    rows = [(1, "filler " * 700_000), (2, "seldom seen"), (3, "seldom seen"), (4, "seldom seen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_scoring.score_texts(table, F.col("doc_id") < 4).collect()}
    assert found[4].score > found[4].base_score + 5


def test_toxic_passages_are_all_maximal_segments():
    weights = toxicity.WordWeights({"bad": 2.0, "vile": 3.0})
    words = ["ok"] * 5 + ["bad", "vile"] + ["ok"] * 200 + ["bad"] + ["ok"] * 3
    assert [(a, b) for a, b, _ in toxicity.passages(words, weights)] == [(5, 7), (207, 208)]
    assert toxicity.passages([], weights) == []
