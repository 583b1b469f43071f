"""Token ids as Arrow files of equal-length sequences.

Documents are encoded, sorted by id and laid end to end.  Each task writes one
Arrow file whose record batches hold ``ids`` and ``mask`` as fixed-size lists,
so sequence i of a memory-mapped file is found without reading the others.  Ids
take two bytes if the vocabulary allows it, else four.  A mask value is one bit:
true for the token that ends a document, false for any other and null for
padding at a file's end.  A second file beside it lists the documents' ids.

A file is written under a name of its own and then moved into place, so a
repeated task leaves one whole file.

Defined results: a null or empty text is the end token alone; a document
without an id comes first; repeated rows are written one by one; an empty table
gives no files.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_TOKEN = 2
_ENCODE_AT_ONCE = 32


def id_type(tokenizer_json: str, end_token: int) -> pa.DataType:
    """The smallest type that holds every id of the vocabulary and the end token."""
    from tokenizers import Tokenizer

    largest = max(end_token, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return pa.uint16() if largest < 1 << 16 else pa.uint32()


def _encoded(batches, tokenizer_json: str, end_token: int):
    """Small batches of ``doc_id`` and ``ids``, the little-endian 32-bit ids with the end token."""
    # Spark already runs a task on each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    end = np.array([end_token], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, _ENCODE_AT_ONCE):
            part = batch.slice(at, _ENCODE_AT_ONCE)
            found = tokenizer.encode_batch_fast(part.column("text").to_pylist(), add_special_tokens=False)
            ids = pa.array([np.array(e.ids, "<u4").tobytes() + end for e in found], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])


def write_sequences(docs: DataFrame, folder: str, tokenizer_json: str,
                    length: int = SEQUENCE_LENGTH, end_token: int = END_TOKEN) -> DataFrame:
    """Write the files below ``folder``; a row per file with its ``part``, ``path`` and ``n_tokens``."""
    kind = id_type(tokenizer_json, end_token)

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        row = pa.list_(kind, length)
        marks = pa.list_(pa.bool_(), length)
        schema = pa.schema([("ids", row), ("mask", marks)])
        per_batch = length * SEQUENCES_PER_BATCH
        name, own = f"{base}/part-{part:05d}.arrow", f"{base}/.{uuid.uuid4().hex}"
        ids, mask, waiting, total, writer = [], [], 0, 0, None

        def flush(last: bool):
            nonlocal ids, mask, waiting
            a, m = np.concatenate(ids), np.concatenate(mask)
            size = len(a)
            if last:
                fill = -size % length
                a, m = np.pad(a, (0, fill)), np.pad(m, (0, fill))
            padding = np.arange(len(a)) >= size
            whole = len(a) if last else len(a) // per_batch * per_batch
            for at in range(0, whole, per_batch):
                end = min(whole, at + per_batch)
                writer.write_batch(pa.RecordBatch.from_arrays([
                    pa.FixedSizeListArray.from_arrays(pa.array(a[at:end]), type=row),
                    pa.FixedSizeListArray.from_arrays(pa.array(m[at:end], mask=padding[at:end]), type=marks)], schema=schema))
            ids, mask, waiting = [a[whole:]], [m[whole:]], len(a) - whole

        for batch in _encoded(batches, tokenizer_json, end_token):
            if writer is None:
                store.create_dir(base, recursive=True)
                sink, beside = store.open_output_stream(own), store.open_output_stream(f"{own}.docs")
                writer = pa.ipc.new_file(sink, schema)
                names = pa.ipc.new_file(beside, pa.schema([("doc_id", batch.schema.field("doc_id").type)]))
            names.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id")], names=["doc_id"]))
            for value in batch.column("ids"):
                a = np.frombuffer(value.as_buffer(), "<u4").astype(kind.to_pandas_dtype())
                m = np.zeros(len(a), bool)
                m[-1] = True
                ids.append(a)
                mask.append(m)
                waiting += len(a)
                total += len(a)
                if waiting >= per_batch:
                    flush(False)
        if writer is not None:
            flush(True)
            for open_ in (writer, names, sink, beside):
                open_.close()
            store.move(f"{own}.docs", f"{name}.docs")
            store.move(own, name)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [name], "n_tokens": pa.array([total], pa.int64())})

    in_order = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(
        F.asc_nulls_first("doc_id"), "text")
    return in_order.mapInArrow(run, "part int, path string, n_tokens long")


def _ids(store, path: str):
    with pa.ipc.open_file(store.open_input_file(path)) as reader:
        for k in range(reader.num_record_batches):
            yield from reader.get_batch(k).column("doc_id").to_pylist()


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document."""
    # One row per file.
    listed = sorted(files.collect(), key=lambda r: r.part)
    starts = np.cumsum([0, *[r.n_tokens for r in listed]]).tolist()
    spark = files.sparkSession
    table = spark.createDataFrame([(r.part, r.path, s) for r, s in zip(listed, starts)],
                                  "part int, path string, start long")

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                begin, size, crc = row["start"], 0, 0
                names = _ids(store, f"{row['path']}.docs")
                with pa.ipc.open_file(store.open_input_file(row["path"])) as reader:
                    for k in range(reader.num_record_batches):
                        block = reader.get_batch(k)
                        ids = block.column("ids").flatten().to_numpy()
                        mask = block.column("mask").flatten()
                        # Padding follows a file's last document.
                        ends = np.flatnonzero(mask.fill_null(False).to_numpy(zero_copy_only=False)) + 1
                        tokens = len(mask) - mask.null_count
                        out, first = [], 0
                        for end in ends.tolist():
                            crc = zlib.crc32(ids[first:end].astype("<u4").tobytes(), crc)
                            size += end - first
                            out.append((next(names), begin, size, crc))
                            begin, first, size, crc = begin + size, end, 0, 0
                        rest = ids[first:tokens]
                        crc, size = zlib.crc32(rest.astype("<u4").tobytes(), crc), size + len(rest)
                        if out:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*out), (
                                    pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.repartition(max(1, len(listed))).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
