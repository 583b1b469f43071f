"""Removing lines that many documents share.

A line's key is the line without blanks at its ends and with A-Z in lower case.
Long keys found in many documents stay only in the document with the largest
id.  The operator returns a bitmap of the lines to keep instead of text.

Keys are compared by 128 bits of hashes.  Counts are summed before the shuffle,
so a line that a third of all documents share costs one row per task.  Only
keys that many documents hold are joined back to the places where they stand.

Defined results: a null or empty text is one empty line; repeated rows count as
separate documents, and all rows with the largest id keep the line; a document
without an id loses a shared line unless no holder has an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.shared import ascii_lower, landed, text_key

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
_BLANKS = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``keep`` for every document that loses lines.

    Bit i mod 64 of ``keep[i div 64]`` is set when line i stays; the lines after
    the last word all stay.
    """
    stripped = F.transform(lines_of(F.col("text")), lambda line, at: F.struct(
        at.alias("at"), F.when(F.length(line) >= min_length, F.btrim(line, F.lit(_BLANKS))).alias("key")))
    hashed = F.transform(F.filter(stripped, lambda x: F.length(x.key) >= min_length), lambda x: F.struct(
        F.xxhash64(ascii_lower(x.key)).alias("a"), F.xxhash64(F.lit(7), ascii_lower(x.key)).alias("b"),
        x.at.alias("at")))
    lines = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.sort_array(hashed).alias("lines"))
             .where(F.size("lines") > 0))

    def marked(line, i):
        """A key counts once in a document, where it stands first among its equals."""
        before = F.get("lines", i - 1)
        first = (i == 0) | (before.a != line.a) | (before.b != line.b)
        return F.struct(line.at.alias("at"), line.a.alias("a"), line.b.alias("b"), first.alias("first"))

    places = landed(lines.select("doc_id", "text_key", F.explode(F.transform("lines", marked)).alias("line"))
                    .select("doc_id", "text_key", "line.*"))
    shared = landed(places.groupBy("a", "b")
                    .agg(F.sum(F.col("first").cast("int")).alias("n"), F.max("doc_id").alias("last"))
                    .where(F.col("n") >= min_documents).select("a", "b", "last"))
    dropped = places.join(shared, ["a", "b"]).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    words = (dropped.groupBy("doc_id", "text_key", F.floor(F.col("at") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
             .groupBy("doc_id", "text_key")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("gone")))
    keep = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("gone"))),
                       lambda w: F.bitwise_not(F.coalesce(F.col("gone")[w], F.lit(0).cast("long"))))
    return words.select("doc_id", "text_key", keep.alias("keep"))


def drop_shared_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with the text that is left; ``_lines`` and ``_dropped`` count its lines."""
    bitmaps = keep_bitmaps(docs, **limits).alias("r")
    both = docs.withColumn("_key", text_key(F.col("text"))).alias("l").join(
        bitmaps, F.expr("l.doc_id <=> r.doc_id AND l._key = r.text_key"), "left")
    lines = lines_of(F.col("l.text"))
    keep = F.col("r.keep")
    left = F.filter(lines, lambda line, i: (F.floor(i / 64) >= F.size(keep)) | (
        F.getbit(F.get(keep, F.floor(i / 64).cast("int")), i % 64) == 1))
    left = F.when(keep.isNull(), lines).otherwise(left)
    text = F.when(keep.isNull(), F.col("l.text")).otherwise(F.concat_ws("\n", left))
    return both.select(*[text.alias(c) if c == "text" else F.col(f"l.`{c}`") for c in docs.columns],
                       F.size(lines).cast("long").alias("_lines"),
                       (F.size(lines) - F.size(left)).cast("long").alias("_dropped"))
