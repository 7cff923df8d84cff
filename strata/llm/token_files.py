"""Tokenised corpora as flat binary files.

A corpus is a folder of shards.  A shard's ``.ids`` file holds the token ids of
its documents one after the other as unsigned little-endian integers (16 or 32
bits, by the vocabulary), its ``.idx`` file 64-bit integers: where each
document starts in the shard, in tokens, then the end of the last one, then the
documents' ids.  Documents ascend by id within and over the shards; those
without an id come first and have ``NO_ID`` in its place, and the list of shards
says how many they are.  The list also has each shard's base, the tokens in all shards before it, so a trainer
maps the files into memory and finds any token or document by arithmetic.

Files are written under a name of their own per attempt and listed only once
the task is done, so a task that is repeated leaves no doubt about what counts.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.workers import keep, trim
from strata.session import checkpoint_dir

#: White space of the Unicode standard; tokenizers never join what is on either side of its start.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: In longer runs of white space, what a tokenizer joins depends on the whole run.
LONG_GAP = re.compile(r"\s\s\s")
#: A full stop or comma that does not follow a word may be one token with what is before it.
LOOSE_MARK = re.compile(r"[\W_][.,]")
#: Stands in a shard's index for an id that is missing.
NO_ID = -1 << 63
#: Distinct pieces that a task remembers before it forgets all but those in use.
REMEMBERED = 500_000


def split_pieces(text: str, special: list[str]) -> list[str]:
    """Cut a text where no token of a byte-level tokenizer can span: before its words' white space.

    Line breaks, full stops and commas after words are cut off too, so that a
    word is the same piece wherever it stands.  ``special`` are the tokens that
    a tokenizer finds before it splits at white space.
    """
    if "\0" in text or text[-1:].isspace() or LONG_GAP.search(text) or LOOSE_MARK.search(text) or any(s in text for s in special):
        return PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace(".", "\0.").replace(",", "\0,").split("\0")


class PieceEncoder:
    """Encodes texts with a tokenizer that splits at white space, each distinct piece once.

    A piece is a word with the white space before it.  Byte-level tokenizers
    with the usual split pattern never merge over its start, nor between a
    word's last letter and a mark behind it, so the ids of a text are those of
    its pieces, in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.newline = self._ids("\n")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.type)

    def _learn(self, new: set[str]) -> None:
        # Most new pieces are encoded together, on lines of their own: one long text is far cheaper than many short ones.
        plain = [p for p in new if p and "\n" not in p and not p[:2].isspace()]
        ids = self._ids("\n".join(plain))
        ends = np.flatnonzero(ids == self.newline[0]) if len(self.newline) == 1 else []
        if len(ends) == len(plain) - 1:
            data, width = ids.tobytes(), self.type.itemsize
            starts, ends = [0, *((ends + 1) * width).tolist()], [*(ends * width).tolist(), len(data)]
            self.known.update(zip(plain, map(data.__getitem__, map(slice, starts, ends))))
            new = new.difference(plain)
        for p in new:
            self.known[p] = self._ids(p).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_pieces(t, self.special) for t in texts]
        distinct = set().union(*split)
        if new := distinct.difference(self.known):
            if len(self.known) > REMEMBERED:
                self.known = {p: self.known[p] for p in distinct.difference(new)}
                trim()
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder; Spark writes local ones as ``file:/path``."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode documents (integer ``doc_id``, ``text``) into token files in ``folder``, a new folder on shared storage.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    ``end_id`` follows every document; a null text is empty.  Rows without an
    id and rows that share one all stay.  Returns the list of shards: ``name``,
    ``base`` and ``n_tokens`` (in tokens), ``n_docs``, ``n_no_id`` (how many of
    them have no id), and ``width`` (bytes of a token id).
    """
    checkpoint_dir(docs.sparkSession)
    fs, path = _open(folder)
    fs.create_dir(path, recursive=True)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep(tokenizer, lambda: PieceEncoder(tokenizer))
        fs, path = _open(folder)
        shard = TaskContext.get().partitionId()
        name = f"{shard:05d}-{uuid.uuid4().hex[:12]}"
        end = np.array([end_id], dtype=encoder.type).tobytes()
        sizes, keys, n_no_id = [], [], 0
        with fs.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                n_no_id += batch["no_id"].true_count
                for i in range(0, len(batch), 128):
                    rows = batch.slice(i, 128)
                    ids = [x + end for x in encoder.encode(rows["text"].to_pylist())]
                    out.write(b"".join(ids))
                    sizes.append(np.fromiter(map(len, ids), np.int64) // encoder.type.itemsize)
                    keys.append(rows["doc_id"].to_numpy().astype(np.int64))
                    if i % 2560 == 0:
                        trim()
        if keys:
            offsets, keys = np.cumsum([0, *np.concatenate(sizes)]), np.concatenate(keys)
            with fs.open_output_stream(f"{path}/{name}.idx") as out:
                out.write(np.concatenate([offsets, keys]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "name": [name], "n_tokens": [int(offsets[-1])], "n_docs": [len(keys)],
                "n_no_id": [n_no_id], "width": pa.array([encoder.type.itemsize], pa.int32())})

    # Rows without an id are dealt out by their text, as there may be too many for one task.
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).sortWithinPartitions("doc_id")
               .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text"))
    # The checkpoint makes this run once: what it returns are the files that count.
    shards = ordered.mapInArrow(encoded, "shard int, name string, n_tokens long, n_docs long, n_no_id long, width int").checkpoint()
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")  # one row a shard
    return shards.select("name", before.alias("base"), "n_tokens", "n_docs", "n_no_id", "width")


def read_tokens(shards: DataFrame, folder: str) -> DataFrame:
    """Documents of a corpus from its files: ``doc_id``, ``start`` and ``n_tokens`` (in tokens), and ``ids_crc32``.

    The checksum is of the document's ids as 32-bit integers, the end included.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = _open(folder)

        def mapped(name: str, kind: str) -> np.ndarray:
            if isinstance(fs, pafs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
            with fs.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read(), dtype=kind)

        for batch in batches:
            for s in batch.itertuples():
                ids, index = mapped(f"{s.name}.ids", f"<u{s.width}"), mapped(f"{s.name}.idx", "<i8")
                cuts = index[:s.n_docs + 1]
                for i in range(0, s.n_docs, 10_000):
                    part = cuts[i:i + 10_001]
                    keys = np.array(index[s.n_docs + 1 + i:][:len(part) - 1], dtype=np.int64)
                    yield pd.DataFrame({
                        "doc_id": pd.arrays.IntegerArray(keys, np.arange(i, i + len(keys)) < s.n_no_id), "start": s.base + part[:-1], "n_tokens": np.diff(part),
                        "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(part[:-1], part[1:])]})

    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents as token files under the session's checkpoint directory and read them back.

    The tokenizer defaults to the byte-level one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{checkpoint_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex[:12]}"
    return read_tokens(write_tokens(docs, folder, tokenizer), folder)


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token files, and what the files say about each document."""
    return tokenize_documents(spark.read.parquet(f"{root}/documents.parquet"))
