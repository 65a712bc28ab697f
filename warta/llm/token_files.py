"""Token ids of documents in compressed files that single documents can be read from.

``spark.read.format("token_frames")`` and ``df.write.format("token_frames")``
read and write rows (doc_id, ids), where ``ids`` holds unsigned 32-bit
little-endian numbers. Each document is compressed into zstandard frames of its
own, a long one into several. The file ends with the documents' ids and number
of frames in a skippable frame, and with a seek table in the public seekable
format: the sizes of every frame before and after compression and a checksum of
its content. Any zstandard tool can decompress a file whole; this reader goes
straight to the frames of the documents that are asked for.

Every task writes files of its own. They count once the driver has listed them,
in order, in ``files.parquet``, so a task that ran twice or failed leaves no
trace in what is read. A folder takes one write. Null and repeated ids are kept.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from warta.llm.packing import load_tokenizer
from warta.llm.words import return_memory, slices, texts_of
from warta.shipping import ensure_on_workers

END_OF_TEXT = 2
#: Most bytes of ids in one frame, and bytes after which a task starts another file.
FRAME_BYTES, FILE_BYTES = 4 << 20, 256 << 20
#: Bytes of ids in one batch of documents read back.
BATCH_BYTES = 4 << 20

#: The public seekable format: magic numbers of a skippable frame, of the seek table and of its end, and the flag for checksums.
SKIPPABLE, SEEK_TABLE, SEEK_END, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
END = struct.Struct("<IBI")

FILES = pa.schema(
    [("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64()), ("least", pa.int64()), ("most", pa.int64()), ("start", pa.int64())]
)


def checksum(content: bytes | memoryview) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """One file in the making."""

    def __init__(self, files: fs.FileSystem, folder: str, name: str):
        import zstandard

        self.name, self.out = name, files.open_output_stream(f"{folder}/{name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.frames: list[int] = []
        self.bytes = self.written = 0

    def add(self, doc_id: int | None, ids: memoryview) -> None:
        for at in range(0, len(ids), FRAME_BYTES):
            part = ids[at : at + FRAME_BYTES]
            packed = self.packer.compress(part)
            self.out.write(packed)
            self.entries.append((len(packed), len(part), checksum(part)))
            self.written += len(packed)
        self.doc_ids.append(doc_id)
        self.frames.append(-(-len(ids) // FRAME_BYTES))
        self.bytes += len(ids)

    def close(self) -> dict:
        """Write what finds the documents, and say what the file holds."""
        listed = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "frames": pa.array(self.frames, pa.int32())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, listed.schema) as stream:
            stream.write_table(listed)
        content = self.packer.compress(sink.getvalue())
        self.out.write(struct.pack("<II", SKIPPABLE, len(content)) + content)
        table = np.array([*self.entries, (len(content) + 8, 0, 0)], ENTRY).tobytes()
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + END.size) + table)
        self.out.write(END.pack(len(table) // ENTRY.itemsize, HAS_CHECKSUMS, SEEK_END))
        self.out.close()
        ends = pc.min_max(listed["doc_id"]).as_py()
        return dict(file=self.name, documents=len(listed), ids=self.bytes // 4, least=ends["min"], most=ends["max"])


@dataclass
class Written(WriterCommitMessage):
    task: int
    files: list[dict]


class TokenWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder)
        task, done, out = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                out = out or FrameWriter(files, folder, f"tokens-{task:05d}-{uuid.uuid4().hex[:12]}.zst")
                out.add(doc_id, memoryview(ids.as_buffer() or b""))
                if out.written >= FILE_BYTES:
                    done.append(out.close())
                    out = None
            return_memory()
        return Written(task, done + ([out.close()] if out else []))

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder)
        if files.get_file_info(f"{folder}/files.parquet").type != fs.FileType.NotFound:
            raise FileExistsError(f"{self.path} already holds documents; write to another folder")
        rows = [file for message in sorted(filter(None, messages), key=lambda m: m.task) for file in message.files]
        start = 0
        for row in rows:
            row["start"], start = start, start + row["ids"]
        pq.write_table(pa.Table.from_pylist(rows, FILES), f"{folder}/files.parquet", filesystem=files)

    def abort(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            for row in message.files:
                files.delete_file(f"{folder}/{row['file']}")


@dataclass
class FilePart(InputPartition):
    file: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str, wanted: list[int] | None):
        self.path, self.wanted = path, wanted

    def partitions(self) -> list[FilePart]:
        files, folder = fs.FileSystem.from_uri(self.path)
        rows = pq.read_table(f"{folder}/files.parquet", filesystem=files).to_pylist()
        if self.wanted is not None:
            rows = [r for r in rows if r["least"] is not None and any(r["least"] <= x <= r["most"] for x in self.wanted)]
        return [FilePart(r["file"], r["start"]) for r in rows]

    def read(self, part: FilePart) -> Iterator[pa.RecordBatch]:
        if part is None:  # a table without documents has no files
            return
        files, folder = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(f"{folder}/{part.file}") as file:
            yield from read_documents(file, part.start, self.wanted)


def read_documents(file: pa.NativeFile, start: int, wanted: Iterable[int] | None = None) -> Iterator[pa.RecordBatch]:
    """The documents of an open file, or only the wanted ones, in the order in which they lie there."""
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    count, _, magic = END.unpack(file.read_at(END.size, file.size() - END.size))
    if magic != SEEK_END:
        raise ValueError("the file has no seek table")
    size = count * ENTRY.itemsize
    entries = np.frombuffer(file.read_at(size, file.size() - END.size - size), ENTRY)
    places = np.cumsum([0, *entries["packed"]], dtype=np.int64)
    listed = file.read_at(int(entries["packed"][-1]) - 8, int(places[-2]) + 8)
    listed = pa.ipc.open_stream(unpacker.decompress(listed)).read_all()
    first = np.cumsum([0, *listed["frames"].to_numpy()])
    before = start + np.cumsum([0, *entries["size"]], dtype=np.int64)[first] // 4
    which = np.arange(len(listed))
    if wanted is not None:
        which = which[pc.fill_null(pc.is_in(listed["doc_id"], pa.array(wanted, pa.int64())), False).to_numpy()]

    held, size = [], 0
    for k in which.tolist():
        frames = []
        for i in range(first[k], first[k + 1]):
            content = unpacker.decompress(file.read_at(int(entries["packed"][i]), int(places[i])))
            if checksum(content) != entries["checksum"][i]:
                raise ValueError(f"frame {i} is damaged")
            frames.append(content)
        held.append((k, frames[0] if len(frames) == 1 else b"".join(frames)))
        size += len(held[-1][1])
        if size >= BATCH_BYTES:
            yield _batch(listed, before, held)
            held, size = [], 0
    if held:
        yield _batch(listed, before, held)


def _batch(listed: pa.Table, before: np.ndarray, held: list[tuple[int, bytes]]) -> pa.RecordBatch:
    which = [k for k, _ in held]
    doc_ids = listed["doc_id"].combine_chunks().take(pa.array(which))
    columns = [doc_ids, pa.array(before[which]), pa.array([ids for _, ids in held], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


class TokenFrames(DataSource):
    """The format. Option ``doc_ids``: read only these documents, a list of ids with commas between them."""

    @classmethod
    def name(cls) -> str:
        return "token_frames"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> TokenReader:
        wanted = self.options.get("doc_ids")
        return TokenReader(self.options["path"], None if wanted is None else [int(x) for x in wanted.split(",") if x])

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        if overwrite:
            raise ValueError("token_frames never replaces files; write to another folder in mode append")
        return TokenWriter(self.options["path"])


def encode(docs: DataFrame, tokenizer: str | None = None, end: int = END_OF_TEXT) -> DataFrame:
    """The token ids of each document (doc_id, text), closed by ``end``; a null text counts as empty."""
    ensure_on_workers(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, sizes = load_tokenizer(path).encode(texts_of(part), end)
            places = pa.py_buffer(4 * np.cumsum([0, *sizes]).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(sizes), [None, places, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = END_OF_TEXT) -> None:
    """Write all documents to a new folder in ascending order of their ids, null first.

    Documents that share an id are ordered by a hash of their texts, and may lie in different files.
    """
    docs.sparkSession.dataSource.register(TokenFrames)
    order = ["doc_id", "hash", "row"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    encode(rows, tokenizer, end).write.format("token_frames").mode("append").save(folder)


def read_tokens(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of a folder: doc_id, ids, and ``start``, the number of ids in all documents before."""
    ensure_on_workers(spark)
    spark.dataSource.register(TokenFrames)
    reader = spark.read.format("token_frames")
    return (reader if doc_ids is None else reader.option("doc_ids", ",".join(map(str, doc_ids)))).load(folder)
