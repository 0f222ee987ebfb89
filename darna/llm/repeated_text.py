"""Remove text that occurs earlier in the corpus, byte for byte.

A byte goes if any string of ``length`` bytes over it also starts earlier: in
a document with a smaller id, or further ahead in the same one.  Such strings
are found exactly, without sorting every suffix of the corpus:

1. Each string's *anchor* is the least hashed piece of ``PIECE`` bytes in it.
   Neighbouring strings mostly share one, and form a *run*.  Equal strings
   have equal anchors, so only runs whose anchor occurs again can matter.
2. Of runs with equal bytes, all but the earliest are repeats as a whole.
3. The earliest runs can still share some strings with other runs of their
   anchor, where repeated text begins or ends.  They are cut into groups of up
   to ``STEP`` strings at fixed distances from the anchor.  Only groups whose
   common core occurs again are taken apart into single strings.

Every step counts or takes minima before it shuffles, and joins the result
back, so a passage that very many documents share is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darna.llm.shingles import Rolling, in_portions, in_slices, mix
from darna.session import materialize, release

PIECE, STEP = 24, 20
_PLACE = np.uint64((1 << 31) - 1)


def runs_of(texts: list[bytes], length: int):
    """Runs of strings with a common anchor: for each text, columns start, count, at, anchor, content.

    ``at`` is the distance from the first string's start to the anchor.
    """
    for portion in in_portions(texts):
        sizes = np.array([len(t) for t in portion])
        ends = np.cumsum(sizes)
        rolling = Rolling(b"".join(portion))
        if ends[-1] < length:
            yield from ([np.empty(0, np.int64)] * 5 for _ in portion)
            continue
        pieces = rolling.hashes(np.arange(ends[-1] - PIECE + 1), PIECE)
        least, width, span = pieces & ~_PLACE | np.arange(len(pieces), dtype=np.uint64), length - PIECE + 1, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        anchor = (least & _PLACE).astype(np.int64)
        inside = np.flatnonzero(np.repeat(ends, sizes)[:len(anchor)] - np.arange(len(anchor)) >= length)
        new = np.ones(len(inside), bool)
        new[1:] = (anchor[inside[1:]] != anchor[inside[:-1]]) | (np.diff(inside) > 1)
        first = np.flatnonzero(new)
        start, count = inside[first], np.diff(np.append(first, len(inside)))
        content = rolling.hashes(start, count + length - 1) + count.astype(np.uint64)
        owner = np.searchsorted(ends, start, side="right")
        columns = (start - (ends - sizes)[owner], count, anchor[start] - start, pieces[anchor[start]].view(np.int64), mix(content).view(np.int64))
        cuts = np.searchsorted(owner, np.arange(len(portion) + 1))
        yield from ([c[a:b] for c in columns] for a, b in zip(cuts, cuts[1:]))


def _listed(rows, fields) -> pa.Array:
    """An Arrow array of lists of structs from columns of numbers."""
    offsets = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])]).astype(np.int32)
    columns = [pa.array(np.concatenate([r[n] for r in rows]) if len(rows) else [], kind) for n, (_, kind) in enumerate(fields)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in fields]))


def _again(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    often = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    return rows.join(often, key, "left_semi")


def _earliest(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min(F.struct("doc", "tie", "start")).alias("first"), F.count(F.lit(1)).alias("_n"))


def _later(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key also occurs in an earlier place."""
    return (rows.join(_earliest(rows, key).where("_n > 1"), key)
            .where(F.struct("doc", "tie", "start") > F.col("first")).select("doc", "tie", "start", "count"))


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Strings of ``length`` bytes that also start earlier: doc, tie, start and count of neighbouring ones.

    ``docs`` has doc (order of the documents), tie (tells documents with the
    same doc apart) and data (bytes).
    """
    fields = [("start", pa.int32()), ("count", pa.int32()), ("at", pa.int32()), ("anchor", pa.int64()), ("content", pa.int64())]

    @F.arrow_udf("array<struct<start:int, count:int, at:int, anchor:bigint, content:bigint>>")
    def runs(data: pa.Array) -> pa.Array:
        return in_slices(lambda part: _listed(list(runs_of([d.as_py() for d in part], length)), fields), data)

    @F.arrow_udf("array<struct<core:bigint, start:int, count:int, data:binary>>")
    def groups(data: pa.Array, found: pa.Array) -> pa.Array:
        return in_slices(cut_groups, data, found)

    def cut_groups(data: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, rows in zip(data, found, strict=True):
            text, cut = text.as_py(), []
            for r in rows.as_py():
                anchor, last = r["start"] + r["at"], r["start"] + r["count"] - 1
                for n in range((anchor - last) // STEP, r["at"] // STEP + 1):
                    core = anchor - n * STEP  # in all strings that begin up to STEP - 1 bytes before it
                    start, end = max(r["start"], core - STEP + 1), min(last, core) + 1
                    cut.append((core, n, start, end - start))
            cores = np.array([c[:2] for c in cut], np.int64).reshape(-1, 2)
            keys = mix(Rolling(text).hashes(cores[:, 0], length - STEP + 1) + cores[:, 1].astype(np.uint64)).view(np.int64)
            out.append([{"core": int(k), "start": s, "count": n, "data": text[s:s + n + length - 1]} for k, (_, _, s, n) in zip(keys, cut, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("core", pa.int64()), ("start", pa.int32()), ("count", pa.int32()), ("data", pa.binary())])))

    @F.arrow_udf("array<bigint>")
    def strings(data: pa.Array) -> pa.Array:
        return in_slices(each_string, data, rows=2048)

    def each_string(data: pa.Array) -> pa.Array:
        parts = [d.as_py() for d in data]
        counts = np.array([len(p) - length + 1 for p in parts], np.int64)
        offsets, begins = np.concatenate([[0], np.cumsum(counts)]), np.cumsum([0, *map(len, parts)])[:-1]
        places = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], counts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(Rolling(b"".join(parts)).hashes(places, length).view(np.int64)))

    every = docs.select("doc", "tie", F.explode(runs("data")).alias("r")).select("doc", "tie", "r.*")
    known = materialize(_again(every, "anchor"), "runs")
    whole = materialize(_later(known, "content"), "repeated-runs")
    # The earliest run of each content, where its anchor has other contents too.
    first = known.groupBy("content").agg(F.min(F.struct("doc", "tie", "start", "count", "at", "anchor")).alias("r")).select("r.*")
    edges = materialize(_again(first, "anchor").groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "count", "at")).alias("found")), "edges")
    release(known)
    # Repeated rows of a document are one document.
    cut = docs.join(edges, ["doc", "tie"]).select("doc", "tie", F.explode(groups("data", "found")).alias("g"))
    cores = materialize(cut.select("doc", "tie", "g.*").dropDuplicates(["doc", "tie", "start", "core"]), "cores")
    release(edges)
    near = materialize(_again(cores, "core"), "repeated-cores")
    release(cores)
    single = near.select("doc", "tie", F.posexplode(strings("data")).alias("n", "string"), F.col("start").alias("s"))
    single = single.select("doc", "tie", (F.col("s") + F.col("n")).alias("start"), F.lit(1).alias("count"), "string")
    found = materialize(whole.unionByName(_later(single, "string")), "repeats")
    release(whole, near)
    return found


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add kept and removed to ``docs`` (doc_id, text).

    ``removed`` holds the maximal removed stretches as (start, end) in bytes
    of UTF-8, ``kept`` the other bytes; a cut can fall inside a character.
    Everything is judged on the texts as given.  A null text counts as empty,
    a null doc_id comes first.  Rows with the same doc_id and text are one
    document, with the same result; different texts with the same doc_id
    follow each other in the order of a hash.
    """
    keyed = docs.withColumns({"_data": F.encode(F.coalesce("text", F.lit("")), "UTF-8"),
                              "_doc": F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long"), "_tie": F.hash("text")})
    found = find_repeats(keyed.select(F.col("_doc").alias("doc"), F.col("_tie").alias("tie"), F.col("_data").alias("data")), length)
    spans = (found.groupBy(F.col("doc").alias("_doc"), F.col("tie").alias("_tie"))
             .agg(F.collect_list(F.struct("start", "count")).alias("_found")))

    @F.arrow_udf("struct<kept:binary, removed:array<struct<start:int, end:int>>>")
    def cut(data: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, rows in zip(data, found, strict=True):
            text, change = text.as_py(), None
            if rows.is_valid:
                change = np.zeros(len(text) + 1, np.int64)
                begin, count = (rows.values.field(n).to_numpy() for n in (0, 1))
                np.add.at(change, begin, 1)
                np.add.at(change, begin + count + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                out.append({"kept": np.frombuffer(text, np.uint8)[~gone].tobytes(),
                            "removed": [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]})
            else:
                out.append({"kept": text, "removed": []})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return (keyed.join(spans, ["_doc", "_tie"], "left").withColumn("_cut", cut("_data", "_found"))
            .withColumns({"kept": F.col("_cut.kept"), "removed": F.col("_cut.removed")}).drop("_doc", "_tie", "_data", "_found", "_cut"))
