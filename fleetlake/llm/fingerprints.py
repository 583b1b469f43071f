"""Document fingerprints that tell what changed between versions.

A text's clauses are hashed to 64-bit digests and kept in invertible Bloom
lookup tables: a few small ones of fixed, growing sizes, and one large enough to
list the text's own digests.  Subtracting two tables of one size cancels what
the texts share; peeling the rest gives the digests that differ.  If a small
table holds too many differences to peel, the next larger one is tried, and at
last both sets are listed from their own largest tables.  The likeness is the
share of common digests in all digests.

Defined results: a null text counts as empty; texts without any clause are
wholly alike (1.0) and share nothing with others (0.0); repeated rows get equal
fingerprints.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from operator import sub, xor

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLAUSE_ENDS = re.compile(r"[.,;:!?\n。、，！？]+")
SMALLEST = 24
GROWTH = 4
#: A cell is stored as the XOR of its digests (8 bytes), that of their checks (2) and their number modulo 256.
CELL_BYTES = 11


def checked(digest: int) -> int:
    """A digest with its check above it."""
    return digest | (digest * 0x9E3779B97F4A7C15 >> 56 & 0xFFFF) << 64


def digests(text: str) -> set[int]:
    clauses = {c for part in CLAUSE_ENDS.split(text) if (c := part.strip())}
    return {checked(xxhash.xxh3_64_intdigest(c)) for c in clauses}


class Table:
    """Each digest stands in one cell of each third."""

    def __init__(self, size: int, keys: Iterable[int] = ()):
        self.third = size // 3
        self.n, self.keys = [0] * (3 * self.third), [0] * (3 * self.third)
        for key in keys:
            for at in self.places(key):
                self.n[at] += 1
                self.keys[at] ^= key

    def places(self, key: int) -> tuple[int, int, int]:
        third = self.third
        rest, a = divmod(key, third)
        rest, b = divmod(rest, third)
        return a, third + b, 2 * third + rest % third

    def minus(self, other: "Table") -> "Table":
        rest = Table(0)
        rest.third = self.third
        rest.n, rest.keys = list(map(sub, self.n, other.n)), list(map(xor, self.keys, other.keys))
        return rest

    def peel(self) -> set[int] | None:
        """The digests in the table, which this empties, or None if it can't be emptied."""
        found, n, keys = set(), self.n, self.keys
        single = [at for at, count in enumerate(n) if count in (1, -1)]
        while single:
            at = single.pop()
            count, key = n[at], keys[at]
            if count not in (1, -1) or key != checked(key & 0xFFFFFFFFFFFFFFFF) or key in found:
                continue
            found.add(key)
            for place in self.places(key):
                n[place] -= count
                keys[place] ^= key
                if n[place] in (1, -1):
                    single.append(place)
        return None if any(n) or any(keys) else found

    def to_bytes(self) -> bytes:
        return b"".join([(key | (n & 255) << 80).to_bytes(CELL_BYTES, "little") for n, key in zip(self.n, self.keys)])


class Fingerprint:
    def __init__(self, text: str):
        keys = digests(text)
        size = 4 * len(keys) // 3 + 6
        while (listed := Table(size, keys).peel()) != keys:
            size += size // 4 + 3
        self.listed, self.largest, self.tables = listed, Table(size, keys), []
        step = SMALLEST
        while step < size:
            self.tables.append(Table(step, keys))
            step *= GROWTH

    def to_text(self) -> str:
        return base64.b64encode(b"".join(t.to_bytes() for t in [*self.tables, self.largest])).decode()

    def likeness(self, other: "Fingerprint") -> float:
        for a, b in zip(self.tables, other.tables):
            if (found := a.minus(b).peel()) is not None:
                changed = len(found)
                break
        else:
            changed = len(self.listed ^ other.listed)
        union = (len(self.listed) + len(other.listed) + changed) / 2
        return 1 - changed / union if union else 1.0


def in_order_with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id``, ``text``, ``bucket`` and ``guest``, to be read in order within a bucket.

    Buckets are ranges of descending ids.  The first document of the next
    bucket (after the last: of the first) closes each bucket as a guest.  A
    document without an id comes last.
    """
    lowest = -(1 << 63)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("_key"))
    cuts = keyed.select("_key").approxQuantile("_key", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted({int(c) for c in cuts})]).cast("array<long>")
    bucket = F.size(F.filter(cuts, lambda c: c > F.col("_key")))
    # One row per bucket.
    tops = keyed.groupBy(bucket.alias("bucket")).agg(F.max("_key").alias("top")).orderBy("bucket").collect()
    own = F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("guest")))
    if not tops:
        return keyed.select("*", F.explode(own).alias("_at")).select("doc_id", "text", "_key", "_at.*")
    hosts = F.create_map(*[F.lit(x) for host, row in zip([tops[-1], *tops], tops) for x in (row.top, host.bucket)])
    host = F.when(F.col("_key").isin([r.top for r in tops]), hosts[F.col("_key")])
    places = F.when(host.isNull(), own).otherwise(F.concat(own, F.array(
        F.struct(host.alias("bucket"), F.lit(True).alias("guest")))))
    return keyed.select("*", F.explode(places).alias("_at")).select("doc_id", "text", "_key", "_at.*")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, which ends in the next text's beginning.

    ``near_edited`` and ``near_next`` are the likeness to the edited version
    and to the next document, in descending order of ids.
    """
    import hashlib

    import pyarrow as pa

    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = in_order_with_next(docs, buckets).repartition("bucket").sortWithinPartitions(
        "bucket", "guest", F.desc("_key"), "text")

    def run(batches):
        last = None
        for batch in batches:
            out = []
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            buckets_, guests = batch.column("bucket").to_pylist(), batch.column("guest").to_pylist()
            for i, doc_id in enumerate(ids):
                text = texts[i].as_py()
                here = (buckets_[i], guests[i], doc_id, text, Fingerprint(text))
                if last and last[0] == here[0] and not last[1]:
                    _, _, own_id, own, mark = last
                    cut = len(own) // 3
                    edited = own[:len(own) - cut] + text[:cut]
                    new = Fingerprint(edited)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                mark.to_text(), new.to_text(), mark.likeness(new), mark.likeness(here[4])))
                last = here
                if len(out) >= 500:
                    yield pack(out)
                    out = []
            if out:
                yield pack(out)

    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def pack(out):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return rows.select("doc_id", "text", "bucket", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
             " edited_fingerprint string, near_edited double, near_next double")
