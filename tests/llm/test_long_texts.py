"""Very long words and texts with very many lines finish soon; all of it made up for the tests."""

import time
from collections import defaultdict

from fleetlake.llm import line_dedup, surrogates

SCHEMA = "doc_id long, text string"


def test_personal_data_beside_a_word_of_a_million_letters(spark):
    blob = "QUJDRA" * 170_000
    docs = spark.createDataFrame([(1, f"{blob} write to ann.lee@example.org {blob}"), (2, blob)], SCHEMA)
    begun = time.time()
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert time.time() - begun < 60
    assert (found[1].n_replaced, found[2].n_replaced, found[2].text) == (1, 0, blob)
    assert "ann.lee" not in found[1].text and found[1].text.startswith(blob) and found[1].text.endswith(blob)


def test_shared_lines_of_a_text_with_100000_lines(spark):
    def line(i):
        return f"a made up line that is long enough to count, number {i}"

    texts = {i: "\n".join([line(i), f"  {line(-1).upper()}\t", line(-1), "short", line(-2)]) for i in range(5)}
    texts[2] = "\n".join([*map(line, range(100, 50_100)), *map(line, range(100, 50_100)), line(-1)])
    begun = time.time()
    left = {r.doc_id: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    assert time.time() - begun < 60
    holders = defaultdict(set)
    for i, text in texts.items():
        for x in text.split("\n"):
            holders[x.strip().lower()].add(i)
    for i, text in texts.items():
        want = [x for x in text.split("\n") if not (
            len(k := x.strip().lower()) >= 40 and len(holders[k]) >= 5 and i != max(holders[k]))]
        assert left[i].text == "\n".join(want)
        assert left[i]["_dropped"] == len(text.split("\n")) - len(want)
