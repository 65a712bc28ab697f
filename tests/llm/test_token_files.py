"""Token files: an exact round trip, reads of single documents, and damage that is noticed."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import DOCS, awkward
from warta.llm import token_files


@pytest.fixture(scope="module")
def full():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_round_trip_in_order(spark, tmp_path, full):
    rows = [*awkward(), (3, "a second text with the same id", "en", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).withColumnRenamed("source", "ids")
    token_files.write_tokens(docs, str(tmp_path / "out"))
    back = sorted(token_files.read_tokens(spark, str(tmp_path / "out")).collect(), key=lambda r: r["start"])
    expected = sorted(((r[0], [*full.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows), key=str)
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in back), key=str) == expected
    ids = [r["doc_id"] for r in back]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    assert [r["start"] for r in back] == np.cumsum([0, *(len(r["ids"]) // 4 for r in back)]).tolist()[:-1]


def test_reads_only_what_is_asked_for(spark, tmp_path, monkeypatch):
    """Other documents' frames are not even opened: they are damaged here."""
    folder = str(tmp_path / "out")
    docs = spark.createDataFrame([(i, f"word{i} " * 50, None, None, None) for i in range(40)], DOCS)
    token_files.write_tokens(docs.coalesce(1), folder)
    whole = {r["doc_id"]: r for r in token_files.read_tokens(spark, folder).collect()}
    name = next(f for f in sorted(os.listdir(folder)) if f.endswith(".zst"))
    content = bytearray((tmp_path / "out" / name).read_bytes())
    content[10:14] = bytes(255 - b for b in content[10:14])  # inside the first document's frame
    (tmp_path / "out" / name).write_bytes(content)
    picked = token_files.read_tokens(spark, folder, [7, 31, 99]).collect()
    assert [(r["doc_id"], r) for r in picked] == [(i, whole[i]) for i in (7, 31)]
    with pytest.raises(Exception, match="damaged|decompress|corrupt"):
        token_files.read_tokens(spark, folder, [0]).collect()


def test_files_follow_the_public_format(tmp_path, monkeypatch):
    """Long documents span frames, and a plain decompressor reads the file from end to end."""
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    files = pa.fs.LocalFileSystem()
    out = token_files.FrameWriter(files, str(tmp_path), "x.zst")
    parts = [np.arange(n, dtype="<u4").tobytes() for n in (1, 100, 0, 16, 17)]
    for i, part in enumerate(parts):
        out.add(i if i != 3 else None, memoryview(part))
    assert out.close() == {"file": "x.zst", "documents": 5, "ids": 134, "least": 0, "most": 4}
    with files.open_input_file(str(tmp_path / "x.zst")) as file:
        rows = [r for b in token_files.read_documents(file, 1000) for r in b.to_pylist()]
    assert [r["ids"] for r in rows] == parts and [r["doc_id"] for r in rows] == [0, 1, 2, None, 4]
    assert [r["start"] for r in rows] == [1000, 1001, 1101, 1101, 1117]
    plain = "import sys, zstandard as z; f = open(sys.argv[1], 'rb'); sys.stdout.buffer.write(z.ZstdDecompressor().stream_reader(f, read_across_frames=True).read())"
    read = subprocess.run([sys.executable, "-c", plain, str(tmp_path / "x.zst")], capture_output=True, check=True).stdout
    assert read == b"".join(parts)


def test_a_folder_takes_one_write_and_may_be_empty(spark, tmp_path):
    nothing = spark.createDataFrame([], DOCS)
    token_files.write_tokens(nothing, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(Exception, match="already holds documents"):
        token_files.write_tokens(nothing, str(tmp_path / "none"))
