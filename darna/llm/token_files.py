"""Token-id files: documents as compressed, checksummed blocks of token ids.

A file set is a folder of two Parquet tables, so any store that Spark reaches
can hold it.  ``blocks`` has one row for each block of whole documents:
``part`` and ``first`` (where its ids begin within the part), the documents'
ids and lengths, and the coder's states, places, words and checksum.
``counts`` has how often each token id occurs in the corpus: the frequency
table that all blocks share.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from darna.llm import rans
from darna.session import materialize, release

RAW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                 ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
RAW_DDL = "part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
CODED = pa.struct([("n_ids", pa.int64()), ("lanes", pa.int32()), ("states", pa.binary()),
                   ("places", pa.list_(pa.int64())), ("words", pa.binary()), ("checksum", pa.int64())])
CODED_DDL = "struct<n_ids:bigint, lanes:int, states:binary, places:array<bigint>, words:binary, checksum:bigint>"
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

LONG_RUN = 50_000
# How byte-level BPE splits text into words, in the pattern language of tiktoken.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Byte-level BPE of whole texts by a tokenizer file (JSON).

    tiktoken runs the file's vocabulary: ids of merged tokens ascend in the
    order of the merges, so they are its ranks.  The ids are those of the
    tokenizers library, in a fraction of its time.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {symbol: n for n, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte_of.__getitem__, token)): n for token, n in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._path = path

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; strings of special tokens become these.

        tiktoken gives up on very long runs of white space; texts with such a
        run go to the tokenizers library.
        """
        if len(text) > LONG_RUN and any(len(run) > LONG_RUN for run in re.findall(r"\s{9,}", text)):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it has a glyph, else the next from U+0100."""
    glyph = [33 <= b <= 126 or 161 <= b <= 255 and b != 173 for b in range(256)]
    return [chr(b if glyph[b] else 256 + b - sum(glyph[:b])) for b in range(256)]


_encoders: dict[str, TextEncoder] = {}


def _blocks_of(tokenizer: str, end_id: int, block_ids: int):
    """Encode a task's documents, in their order, into blocks of at least ``block_ids`` ids."""

    def run(batches):
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, TextEncoder(tokenizer))
        part, end, first = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), 0
        docs, texts, held = [], [], 0

        def block():
            return pa.RecordBatch.from_pylist([{"part": part, "first": first, "doc_ids": docs,
                                                "lengths": [len(t) // 4 for t in texts], "ids": b"".join(texts)}], RAW)

        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                docs.append(doc.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= block_ids:
                    yield block()
                    first, docs, texts, held = first + held, [], [], 0
        if docs:
            yield block()

    return run


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            here = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
            if len(here) > len(total):
                total, here = here, total
            total[:len(here)] += here
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


class FrequencyTable:
    """Counts of all token ids, from which each Python worker builds the slot table once."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    @cached_property
    def slots(self) -> rans.SlotTable:
        return rans.SlotTable(self.counts)


def _shared_table(counts: DataFrame):
    """The frequency table for every task; its size is that of the vocabulary."""
    rows = counts.collect()
    dense = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        dense[r["id"]] = r["n"]
    return counts.sparkSession.sparkContext.broadcast(FrequencyTable(dense))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 19) -> None:
    """Write the token ids of ``docs`` (doc_id, text) in ascending order of doc_id to the folder ``path``.

    Each document's ids end with ``end_id``.  A null text counts as empty, a
    null doc_id comes first, and documents with the same doc_id stand one
    after the other.  Other columns aren't stored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
    raw = materialize(ordered.sortWithinPartitions("doc_id").mapInArrow(_blocks_of(tokenizer, end_id, block_ids), RAW_DDL),
                      "token-ids")
    (raw.select("ids").mapInArrow(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
     .write.parquet(f"{path}/counts"))
    shared = _shared_table(spark.read.parquet(f"{path}/counts"))

    @F.arrow_udf(CODED_DDL)
    def coded(ids: pa.Array) -> pa.Array:
        return pa.array([rans.encode(np.frombuffer(i.as_py(), "<u4"), shared.value.slots) for i in ids], CODED)

    raw.withColumn("coded", coded("ids")).select("part", "first", "doc_ids", "lengths", "coded.*").write.parquet(f"{path}/blocks")
    release(raw)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (number of ids before it in the set), ids (packed, end id included)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    shared = _shared_table(spark.read.parquet(f"{path}/counts"))
    # One row for each part, whose number was set when the files were written.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids = rans.decode(block, shared.value.slots)
                ends = np.cumsum([0, *block["lengths"]])
                starts = ends[:-1] + block["offset"] + block["first"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], schema=DOCS)

    return blocks.join(F.broadcast(offsets), "part").mapInArrow(documents, "doc_id bigint, start bigint, ids binary")
