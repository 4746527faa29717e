"""Token ids in length-delimited binary record files, each with an offset index.

A record file holds one record after another.  All numbers are little-endian:

    length     8 bytes   bytes of the payload
    check      4 bytes   masked CRC-32 of the length field
    payload    doc_id (8 bytes), bytes per id (2 or 4, in 4 bytes), then the ids
    check      4 bytes   masked CRC-32 of the payload

Its index file, ``<name>.index``, has 24 bytes for each record: doc_id, the
record's offset and its number of ids, 8 bytes each.  A reader can so fetch
records in any order, or stream the record file without the index.  A masked
checksum is rotated by 15 bits and has a constant added, so that records held
inside records still get checksums unlike their own.

Every attempt of a task writes files with new names.  The manifest, which
Spark commits, lists only those of the attempts that count, so a lost executor
or a repeated task leaves at most files that nobody reads.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.array_store import open_store
from tillcast.llm.word_ids import WordIds
from tillcast.session import run_location

MASK_DELTA = 0xA282EAD8
INDEX_ROW = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_ids", "<i8")])
MANIFEST = "file string, first_doc long, n_records long, n_ids long"
READ_BYTES = 16 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record; ids go in two bytes each where all of them fit."""
    width = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
    payload = struct.pack("<qI", doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: memoryview, at: int) -> tuple[int, np.ndarray, int]:
    """The doc_id and ids of the record at ``at``, and where the next one starts; damage raises ValueError."""
    length, check = struct.unpack_from("<QI", data, at)
    if masked_crc(bytes(data[at:at + 8])) != check:
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[at + 12:at + 12 + length]
    end = at + 12 + length
    if len(payload) < length or masked_crc(payload) != struct.unpack_from("<I", data, end)[0]:
        raise ValueError(f"damaged record at byte {at}")
    doc_id, width = struct.unpack_from("<qI", payload)
    return doc_id, np.frombuffer(payload[12:], f"<u{width}").astype(np.uint32), end + 4


def write_records(documents: DataFrame, folder: str, encoder: Callable[[], WordIds], end_id: int) -> DataFrame:
    """Encode all texts and write them to record files in ``folder``, in ascending order of doc_id.

    Every document gets ``end_id`` after its ids, so that one with a null or
    empty text has one id.  ``encoder`` is called in the tasks.  Returns the
    manifest, one row for each file: its name, first doc_id, records and ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        words, name = encoder(), uuid.uuid4().hex
        sink, index, at, first, n_records, n_ids = None, None, 0, None, 0, 0
        for batch in batches:
            if len(batch) == 0:
                continue
            if sink is None:
                store.create_dir(path, recursive=True)
                sink, index = (store.open_output_stream(f"{path}/{name}{x}") for x in (".records", ".index"))
                first = batch.column("doc_id")[0].as_py()
            ids, counts = words.encode(batch.column("text"))
            ends, rows = np.cumsum(counts).tolist(), np.zeros(len(batch), INDEX_ROW)
            rows["doc_id"], rows["n_ids"] = batch.column("doc_id").to_numpy(), counts + 1
            framed = []
            for doc_id, a, b in zip(rows["doc_id"].tolist(), [0, *ends], ends):
                framed.append(frame(doc_id, np.append(ids[a:b], np.uint32(end_id))))
            sizes = np.array([len(x) for x in framed])
            rows["offset"] = at + np.cumsum(sizes) - sizes
            sink.write(b"".join(framed))
            index.write(rows.tobytes())
            at += int(sizes.sum())
            n_records += len(rows)
            n_ids += int(rows["n_ids"].sum())
        if sink is not None:
            sink.close()
            index.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": pa.array([first], pa.int64()),
                                              "n_records": [n_records], "n_ids": [n_ids]})

    manifest = f"{folder}/manifest"
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, MANIFEST).write.parquet(manifest))
    return documents.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_index(folder: str, name: str) -> np.ndarray:
    """The index of one record file: doc_id, offset and n_ids of its records, in file order."""
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{name}.index") as f:
        return np.frombuffer(f.read(), INDEX_ROW)


def read_records(folder: str, name: str, offsets: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """doc_id and ids of the records at the given offsets, in the order of the offsets."""
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{name}.records") as f:
        size, held, at = f.size(), memoryview(b""), 0
        for offset in offsets:
            if not at <= offset <= at + len(held) - 12:
                held, at = memoryview(f.read_at(min(READ_BYTES, size - offset), offset)), offset
            length = struct.unpack_from("<Q", held, offset - at)[0] + 16
            if offset - at + length > len(held):
                held, at = memoryview(f.read_at(min(max(READ_BYTES, length), size - offset), offset)), offset
            yield unframe(held, offset - at)[:2]


def record_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Read all record files back: per document its place in the whole sequence, its ids and their CRC-32.

    ``start`` counts the ids of all documents before it.  Only the manifest,
    one row for each file, is put in order in one place.
    """
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                index = read_index(folder, row["file"])
                crcs = [zlib.crc32(ids.astype("<u4").tobytes())
                        for _, ids in read_records(folder, row["file"], index["offset"].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": index["doc_id"], "start": row["before"] + np.cumsum(index["n_ids"]) - index["n_ids"],
                    "n_tokens": index["n_ids"], "ids_crc32": pa.array(crcs, pa.int64())})

    files = max(1, manifest.count())
    return (placed.select("file", "before").repartition(files, "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


@functools.lru_cache(maxsize=2)
def library_words(tokenizer_file: str) -> WordIds:
    """Encodes words with the ``tokenizers`` library; one for each file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation()
    library.no_padding()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for at in range(0, len(words), 10_000):
            for e in library.encode_batch_fast(words[at:at + 10_000], add_special_tokens=False):
                ids.append(x := e.ids)
                lengths.append(len(x))
        return np.fromiter((i for x in ids for i in x), np.uint32, sum(lengths)), np.array(lengths, np.int64)

    return WordIds(encode)


def document_records(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as token records under the shared folder and read them back.

    The tokenizer file defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_location(spark, "token_records")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return record_digests(write_records(documents, folder, lambda: library_words(path), end_id), folder)
