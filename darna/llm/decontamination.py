"""Find passages of evaluation items inside documents.

Words are runs of ASCII digits, ASCII letters (compared without case) and
non-ASCII characters.  Every ``window`` consecutive words of an item form a
pattern; an item with fewer words is one pattern.  All patterns go into one
Aho-Corasick automaton whose alphabet is the items' vocabulary, so a match
ends at a word number and each document is scanned once, whatever the number
of items.
"""

from __future__ import annotations

from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darna.session import materialize

LEAK = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                  ("words", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                  ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
LEAK_DDL = ("n_words bigint, n_hit bigint, items array<string>, words array<struct<first:int,end:int>>, "
            "spans array<struct<start:int,end:int>>")

# Bytes of UTF-8 text: word bytes lower-cased, all others as blanks.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
_UNKNOWN = "\0"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text; null has none."""
    return (text or "").encode().translate(_NORMAL).split()


class PassageScanner:
    """The automaton over the passages of some items, given as (item id, text)."""

    def __init__(self, items, window: int):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set] = {}
        for item, text in items:
            # One character per known word; surrogates are left out.
            coded = "".join(self.codes.setdefault(w, chr(n + 1 if n < 0xD7FF else n + 0x801))
                            for w in words_of(text) for n in (len(self.codes),))
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[at:at + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern), tuple(i for i in ids if i is not None)))
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: bytes, earlier: dict | None = None) -> dict:
        """Hit words of one UTF-8 text, united with those of an ``earlier`` scan for other items."""
        plain = text.translate(_NORMAL)
        words = plain.split()
        found = {"n_words": len(words), "n_hit": 0, "items": [], "words": [], "spans": []}
        hits = [(w["first"], w["end"]) for w in earlier["words"]] if earlier else []
        items = set(earlier["items"]) if earlier else set()
        if len(self.automaton):
            for last, (length, ids) in self.automaton.iter("".join(map(self.codes.get, words, repeat(_UNKNOWN)))):
                hits.append((last + 1 - length, last + 1))
                items.update(map(str, ids))
        if hits:
            merged: list[list[int]] = []
            for first, end in sorted(hits):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([first, end])
            found["n_hit"] = sum(end - first for first, end in merged)
            found["items"] = sorted(items)
            found["words"] = [{"first": a, "end": b} for a, b in merged]
            found["spans"] = [{"start": a, "end": b} for a, b in _characters(text, plain, merged)]
        return found


def _characters(text: bytes, plain: bytes, ranges) -> list[tuple[int, int]]:
    """Code-point spans, in the original text, of ranges of words."""
    filled = np.frombuffer(b" " + plain + b" ", np.uint8) != 32
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(int(before[edges[2 * a]]), int(before[edges[2 * b - 1]])) for a, b in ranges]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, block_bytes: int = 2_000_000,
                  name: str = "leak") -> DataFrame:
    """Add the struct column ``name``: what each document shares with the items.

    ``n_words`` and ``n_hit`` count the document's words and those inside any
    matched passage; ``items`` holds the matched item ids as strings, sorted;
    ``words`` and ``spans`` are the merged hits as word ranges and as
    code-point ranges of the original text.  A null or empty text has no words
    and no hits.  Repeated rows are judged alike, each on its own; items
    without an id mark words but aren't listed.  All other columns are kept,
    except one that is already called ``name``, which is replaced.

    The automaton travels to every task, so its size is bounded: items beyond
    ``block_bytes`` of text are split into blocks by hash, and the documents
    are scanned once for each block, adding to the hits so far.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = docs.withColumn(name, F.lit(None).cast(f"struct<{LEAK_DDL}>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(PassageScanner(rows, window))
        out = out.withColumn(name, _scan(shared)(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), F.col(name)))
        if block < blocks - 1:
            out = materialize(out, "passages")
    return out


def _scan(shared):
    @F.arrow_udf(f"struct<{LEAK_DDL}>")
    def scan(text: pa.Array, earlier: pa.Array) -> pa.Array:
        scanner = shared.value
        return pa.array([scanner.scan(t.as_py(), e.as_py()) for t, e in zip(text, earlier, strict=True)], LEAK)

    return scan
