"""Group near-duplicate documents.

Documents are sets of word shingles.  SuperMinHash gives each set a signature
in which every element visits all slots in an order of its own, rank after
rank; it stops once no later rank can win a slot.  Documents that agree on a
band of slots are candidates.  These are confirmed on their full sets, and the
confirmed links are merged into groups.

Candidates aren't expanded into pairs.  The least document of each bucket
gathers a family, and every document is first compared with one such document
that it resembles, which joins most copies.  Families that still hold several
groups then meet in portions of bounded size: a task compares all full sets of
a meeting at once, and returns no more links than it takes to join those that
belong together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from darna.llm.components import connected_components
from darna.llm.shingles import in_portions, in_slices, mix, shingle_hashes
from darna.session import materialize, release

SLOTS, BAND = 128, 5
BANDS = SLOTS // BAND
PORTION, SHINGLES = 512, 1 << 21  # documents, and shingles, of a portion
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)

SKETCH = pa.struct([("n", pa.int64()), ("same", pa.binary()), ("slots", pa.binary()), ("bands", pa.list_(pa.int64()))])
SKETCH_DDL = "struct<n:bigint, same:binary, slots:binary, bands:array<bigint>>"


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    out = []
    for portion in in_portions(texts):
        hashes, offsets = shingle_hashes(portion, width)
        out += [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash: one row of slots for each set; rows of empty sets stay free."""
    slots = np.full((len(sets), SLOTS), _FREE)
    sizes = np.array([len(s) for s in sets])
    element = np.concatenate([np.empty(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    random = mix(element + np.uint64(0x51ED270B))
    # Each element's own order of the slots: first, first + step, first + 2 step, ... (step is odd).
    at, step = random & np.uint64(SLOTS - 1), (random >> np.uint64(7)) & np.uint64(SLOTS - 1) | np.uint64(1)
    for rank in range(SLOTS):
        value = mix(random + np.uint64(rank)) >> np.uint64(8) | np.uint64(rank << 56)
        np.minimum.at(slots.reshape(-1), owner * SLOTS + at.astype(np.int64), value)
        unfinished = (slots == _FREE).any(1)[owner]
        if not unfinished.any():
            break
        element, owner, random, at, step = (a[unfinished] for a in (element, owner, random, at, step))
        at = (at + step) & np.uint64(SLOTS - 1)
    return slots


def sketches(texts: list[bytes], width: int) -> list[dict]:
    """Size, content hash, slots of one byte each and band hashes of each text's set."""
    out = []
    for portion in in_portions(texts):
        sets = shingle_sets(portion, width)
        slots = signatures(sets)
        bands = slots[:, :BANDS * BAND].reshape(-1, BANDS, BAND)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
        for n in range(BAND):
            keys = mix(keys * np.uint64(31) + bands[:, :, n])
        low = (mix(slots) & np.uint64(255)).astype(np.uint8)
        for s, l, k in zip(sets, low, keys.view(np.int64), strict=True):
            same = np.array([mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0xABCDEF)).sum(dtype=np.uint64)])
            out.append({"n": len(s), "same": same.tobytes(), "slots": l.tobytes(), "bands": k.tolist() if len(s) else []})
    return out


def _texts(column: pa.Array) -> list[bytes]:
    return [t.as_py().encode() for t in column]


def _bound(least: float) -> float:
    """Slots that two signatures share at least if their sets have a likeness of ``least``: six deviations leave no true pair out."""
    return SLOTS * (least - 6 * (least * (1 - least) / SLOTS) ** 0.5)


@F.arrow_udf(IntegerType())
def _agreement(x: pa.Array, y: pa.Array) -> pa.Array:
    """Number of slots that two signatures share."""
    one, other = (np.frombuffer(b"".join(v.as_py() for v in c), np.uint8).reshape(-1, SLOTS) for c in (x, y))
    return pa.array((one == other).sum(1), pa.int32())


def _sets_of(wanted: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The full shingle sets, packed, of the documents that ``wanted`` (id) names."""
    @F.arrow_udf("binary")
    def whole_set(text: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array([s.tobytes() for s in shingle_sets(_texts(part), width)], pa.binary()), text)

    return materialize(texts.join(wanted.distinct(), "id", "left_semi").select("id", whole_set("text").alias("set")), "shingle-sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) of documents whose full shingle sets are alike enough."""
    @F.arrow_udf("boolean")
    def linked(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(x, y, strict=True):
            a, b = (np.frombuffer(v.as_py(), np.uint64) for v in (one, other))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    sets = _sets_of(pairs.select(F.explode(F.array("u", "v")).alias("id")), texts, width)
    one, other = (sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}")) for c in "uv")
    links = materialize(pairs.join(one, "u").join(other, "v").where(linked("set_u", "set_v")).select("u", "v"), "confirmed")
    release(sets)
    return links


def joined(near: np.ndarray) -> np.ndarray:
    """For each member, the first member that links lead to; ``near`` is their symmetric matrix."""
    first = np.arange(len(near))
    for start in range(len(near)):
        if first[start] == start:
            todo = [start]
            while todo:
                more = np.flatnonzero(near[todo].any(0) & (first > start))
                first[more] = start
                todo = more.tolist()
    return first


def common_elements(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements every two sets share, as a matrix product over those that occur more than once."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    owner, element = owner[shared], (np.cumsum(times > 1) - 1)[element[shared]]
    order = np.argsort(element)
    owner, element = owner[order], element[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, columns):
        a, b = np.searchsorted(element, (start, start + columns))
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owner[a:b], element[a:b] - start] = 1
        out += (holds @ holds.T).astype(np.int64)
    return out


def _meetings(members: DataFrame, least: float) -> DataFrame:
    """Who may be alike across groups: rows (meeting, id, group) of the members of ``members`` (family, id, n, slots, group).

    Families of one group don't meet.  Large ones are split into portions, and
    every two portions meet on their own.  Members of a meeting whose
    signatures link them, directly or through others, stay together.
    """
    bound = _bound(least)

    @F.arrow_udf("array<struct<id:bigint, group:bigint, with:bigint>>")
    def alike(met: pa.Array) -> pa.Array:
        out = []
        for item in met:
            rows = item.as_py()
            slots = np.frombuffer(b"".join(r["slots"] for r in rows), np.uint8).reshape(-1, SLOTS)
            groups = np.array([r["group"] for r in rows])
            near = np.array([(slots == own).sum(1) >= bound for own in slots]) & (groups[:, None] != groups)
            first = joined(near)
            out.append([{"id": r["id"], "group": r["group"], "with": int(f)} for r, f, some in zip(rows, first, near.any(1)) if some])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("group", pa.int64()), ("with", pa.int64())])))

    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PORTION, F.sum("n") / SHINGLES)).cast("int")
    mixed = (members.groupBy("family").agg(parts.alias("parts"), F.min("group").alias("a"), F.max("group").alias("b"))
             .where("a <> b").select("family", "parts"))
    dealt = members.join(mixed, "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = (dealt.groupBy("family", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
           .agg(F.collect_list(F.struct("id", "group", "slots")).alias("met")))
    found = met.select("family", "a", "b", F.explode(alike("met")).alias("m"))
    return found.select(F.struct("family", "a", "b", "m.with").alias("meeting"), "m.id", "m.group")


def _linked_in_meetings(meetings: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (u, v) that join the members of each meeting whose full sets are alike enough."""
    @F.arrow_udf("array<struct<u:bigint, v:bigint>>")
    def links(met: pa.Array) -> pa.Array:
        out = []
        for item in met:
            rows = item.as_py()
            groups, sizes = np.array([r["group"] for r in rows]), np.array([len(r["set"]) // 8 for r in rows])
            both = common_elements([np.frombuffer(r["set"], np.uint64) for r in rows])
            near = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (groups[:, None] != groups)
            out.append([{"u": rows[n]["id"], "v": rows[f]["id"]} for n, f in enumerate(joined(near).tolist()) if n != f])
        return pa.array(out, pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())])))

    sets = _sets_of(meetings.select("id"), texts, width)
    met = meetings.join(sets, "id").groupBy("meeting").agg(F.collect_list(F.struct("id", "group", "set")).alias("met"))
    found = materialize(met.select(F.explode(links("met")).alias("l")).select("l.*"), "further-links")
    release(sets)
    return found


def _grouped(docs: DataFrame, percent: int, width: int) -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs``, stored with a number and the size of their sets, and the head (doc_id, node) of each grouped row."""
    least = percent / 100

    @F.arrow_udf(SKETCH_DDL)
    def sketch(text: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(sketches(_texts(part), width), SKETCH), text)

    every = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), sketch(F.coalesce("text", F.lit(""))).alias("s"))
                        .select("doc", "row", "s.*"), "sketches")
    texts = every.select(F.col("row").alias("id"), F.coalesce("doc.text", F.lit("")).alias("text"))
    with_words = every.where("n > 0 and doc.doc_id is not null")
    # Equal sets count once; their first row stands for them.
    alone = materialize(with_words.groupBy("same").agg(F.min("row").alias("id"), F.min_by(F.struct("n", "slots", "bands"), "row").alias("s"))
                        .select("same", "id", "s.*"), "distinct-sets")
    slots = alone.select("id", "slots")
    buckets = materialize(alone.select("id", F.explode("bands").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("v"), F.max("id").alias("last")).where("v <> last").select("bucket", "v")
    families = materialize(buckets.join(shared, "bucket").select(F.col("v").alias("family"), "id").distinct(), "families")
    release(buckets)
    likely = (families.where("id <> family").toDF("v", "u").join(slots.toDF("u", "slots_u"), "u").join(slots.toDF("v", "slots_v"), "v")
              .select("u", "v", _agreement("slots_u", "slots_v").alias("common")).where(F.col("common") >= _bound(least)))
    first = likely.groupBy("u").agg(F.min(F.struct((F.col("common") < SLOTS * least).alias("unlikely"), "v")).alias("best")).select("u", "best.v")
    first = materialize(first, "first-pairs")
    links = _confirmed(first, texts, width, percent)
    groups = connected_components(links)
    members = families.join(groups.withColumnRenamed("node", "id"), "id", "left").join(alone.select("id", "n", "slots"), "id").select(
        "family", "id", "n", "slots", F.coalesce("component", "id").alias("group"))
    meetings = materialize(_meetings(members, least), "meetings")
    further = _linked_in_meetings(meetings, texts, width, percent)
    copies = with_words.select("row", "same").join(alone.select("same", "id"), "same").where("row <> id").select(F.col("row").alias("u"), F.col("id").alias("v"))
    groups = connected_components(links.unionByName(further).unionByName(copies))
    ids = every.select(F.col("row").alias("node"), F.col("doc.doc_id").alias("doc_id"))
    heads = groups.join(ids, "node").groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("head"))
    groups = materialize(groups.join(heads, "component").select(F.col("node").alias("row"), "head"), "groups")
    release(alone, families, first, meetings, links, further)
    return every, groups


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Add n_shingles, component_id, kept and stays to ``docs`` (doc_id, text).

    Two rows are linked when 100 times their common shingles are at least
    ``percent`` times all of theirs.  ``component_id`` is the least doc_id that
    links lead to, and ``kept`` marks the rows that have it.  ``stays`` is true
    for exactly one row of each group.  A text without words, or null, has no
    shingles and no links.  Rows that share a doc_id are told apart: their
    texts may differ.  A row without a doc_id stays and belongs to no group.
    Columns with the names of the new ones are replaced.
    """
    every, groups = _grouped(docs, percent, width)
    new = {"n_shingles": F.col("n"), "component_id": F.coalesce("head.doc_id", "doc.doc_id"),
           "kept": F.coalesce(F.col("doc.doc_id") == F.col("head.doc_id"), F.lit(True)), "stays": F.coalesce(F.col("row") == F.col("head.node"), F.lit(True))}
    return every.join(groups, "row", "left").select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in new), *(c.alias(name) for name, c in new.items()))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicate_groups`` marks with ``stays``, with their own columns.

    Only the numbers of the rows that go are joined, so texts are shuffled
    only where these are too many to be sent to every task.
    """
    every, groups = _grouped(docs, percent, width)
    gone = materialize(groups.where("row <> head.node").select("row"), "dropped-rows")
    return every.join(gone, "row", "left_anti").select("doc.*")
