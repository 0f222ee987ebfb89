"""Score texts with prediction by partial matching, and with word counts as a baseline.

The model is a trie of byte contexts, up to five bytes back.  A byte is
predicted by the longest context that is known; if it never followed there,
the model escapes to the next shorter context, which leaves out the bytes that
the longer one has ruled out.  A text's score is the log10 probability of all
its bytes and of its end, so the scores of all possible texts sum to 1.

The trie is counted over the whole training text, and stored in buckets by the
two nearest bytes of a context.  Every task gets the frequent contexts: those
whose next bytes each follow, on average, at one in ``NODES`` training
positions or more.  So an order sends at most that many nodes, whatever the
corpus.  Bytes that these contexts don't settle are looked up in the buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darna.llm.shingles import mix
from darna.session import bound_batches, materialize, release

ORDER = 5
NODES = 1 << 22  # nodes of an order sent to every task at most
WORDS = 1_000_000  # words sent to every task at most; the counts of rarer ones are joined
END = b"\xff"  # stands before and after a text: UTF-8 never has this byte
PORTION = 1 << 21
PIECE = 1 << 18  # stored nodes in a row

PACKED = pa.schema([("bucket", pa.int32()), ("codes", pa.binary()), ("counts", pa.binary())])
NODE_ROWS = pa.schema([("bucket", pa.int32()), ("order", pa.int32()), ("codes", pa.binary()), ("counts", pa.binary()), ("totals", pa.binary())])
ANSWERS = pa.schema([("row", pa.int64()), ("bucket", pa.int32()), ("logs", pa.binary())])
# A row has either a text's scores, or a bucket with the codes to look up there for the texts from number ``row`` on.
SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                    ("score", pa.float64()), ("rare", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))),
                    ("bucket", pa.int32()), ("codes", pa.binary())])
SCORED_DDL = ("row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
              "rare array<struct<word:string, n:bigint>>, bucket int, codes binary")


def _portions(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts, and their ends, as (owner, code) arrays of bounded size.

    A code has the byte itself in its lowest eight bits and the bytes before
    it above, the nearest lowest.
    """
    pieces, owners, held = [], [], 0
    for n, text in enumerate(texts):
        whole = END * ORDER + text + END
        for at in range(0, len(text) + 1, PORTION):
            pieces.append(whole[at:at + PORTION + ORDER])
            owners.append(n)
            held += len(pieces[-1])
            if held >= PORTION:
                yield _codes(pieces, owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _codes(pieces, owners)


def _codes(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64)
    lengths = np.array([len(p) for p in pieces])
    codes = data.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= data[:-back] << np.uint64(8 * back)
    first = np.cumsum(lengths) - lengths
    new = np.ones(len(data), bool)
    new[(first[:, None] + np.arange(ORDER)).reshape(-1)] = False
    return np.repeat(np.array(owners, np.uint64), lengths - ORDER), codes[new]


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[len(ordered) > 0], ordered[1:] != ordered[:-1]]))


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, ascending, with their summed counts."""
    if not len(codes):
        return codes, counts
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = _starts(codes)
    return codes[first], np.add.reduceat(counts, first)


class _Tally:
    """Counts of codes, summed up whenever the parts have grown to twice what they sum to."""

    def __init__(self):
        self.parts, self.held, self.settled = [], 0, 1 << 21

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((codes, counts))
        self.held += len(codes)
        if self.held > 2 * self.settled:
            self.settled = max(self.settled, len(self.sum()[0]))

    def sum(self) -> tuple[np.ndarray, np.ndarray]:
        none = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        total = _summed(*(np.concatenate(c) for c in zip(*none, *self.parts)))
        self.parts, self.held = [total], len(total[0])
        return total


def _lowered(column: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode().lower() for t in column]


def _dealt(codes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its codes; the two nearest bytes before decide, so a bucket has all longer contexts of a code, too."""
    bucket = (mix(codes >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    first = _starts(bucket[order])
    for a, b in zip(first, [*first[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def _count_bytes(buckets: int):
    """A task's counts of all codes, dealt out to buckets."""

    def run(batches):
        tally = _Tally()

        def packed():
            codes, counts = tally.sum()
            for bucket, own in _dealt(codes, buckets):
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, "codes": codes[own].tobytes(), "counts": counts[own].tobytes()}], PACKED)

        for batch in batches:
            for _, codes in _portions(_lowered(batch.column(0))):
                codes.sort()
                first = _starts(codes)
                tally.add(codes[first], np.diff(np.append(first, len(codes))))
            if tally.settled > 1 << 24:
                yield from packed()
                tally = _Tally()
        yield from packed()

    return run


def _shorter(codes: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of an order, from those of a longer one: codes, counts, and how often and with how many bytes their contexts occur."""
    codes, counts = _summed(codes & np.uint64((1 << 8 * (order + 1)) - 1), counts)
    if not len(codes):
        return codes, counts, counts, counts
    first = _starts(codes >> np.uint64(8))
    known = np.diff(np.append(first, len(codes)))
    return codes, counts, np.repeat(np.add.reduceat(counts, first), known), np.repeat(known, known)


def _nodes_of(least: float, buckets: int):
    """Sum the counts of a partition's buckets: all longest nodes by bucket, and for each order the contexts whose nodes occur ``least`` times on average.

    Order 1 comes whole, because its contexts are spread over the buckets.
    """

    def run(batches):
        tally = _Tally()
        for batch in batches:
            for codes, counts in zip(batch.column("codes"), batch.column("counts")):
                tally.add(np.frombuffer(codes.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int64))
        codes, counts = tally.sum()
        if least > 1:
            for bucket, own in _dealt(codes, buckets):
                for part in np.array_split(own, -(-len(own) // PIECE)):
                    yield pa.RecordBatch.from_pylist([{"bucket": bucket, "codes": codes[part].tobytes(), "counts": counts[part].tobytes()}], NODE_ROWS)
        for order in range(ORDER, 0, -1):
            codes, counts, totals, known = _shorter(codes, counts, order)
            if len(codes):
                kept = totals >= (least * known if order > 1 else 0)
                yield pa.RecordBatch.from_pylist([{"order": order, "codes": codes[kept].tobytes(), "counts": counts[kept].tobytes(),
                                                   "totals": totals[kept].tobytes()}], NODE_ROWS)

    return run


def _unpacked(batches):
    for batch in batches:
        for codes, counts in zip(batch.column("codes"), batch.column("counts")):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(codes.as_py(), np.int64)),
                                              pa.array(np.frombuffer(counts.as_py(), np.int64))], ["code", "n"])


class _Order(NamedTuple):
    """The nodes of one order, by code, and their contexts."""

    codes: np.ndarray
    logs: np.ndarray  # log10 of a node's count
    contexts: np.ndarray
    total: np.ndarray  # how often a context occurs
    kept: np.ndarray  # how often with a byte that has a node
    known: np.ndarray  # bytes that have a node
    ruled_out: np.ndarray  # how often these bytes follow the next shorter context


class ByteModel:
    """The trie of contexts, ready to predict."""

    def __init__(self, nodes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``nodes``: codes, counts and their contexts' totals for each order from 0."""
        self.orders: list[_Order] = []
        shorter = None
        for order in range(ORDER + 1):
            none = np.empty(0, np.int64)
            codes, counts, totals = nodes.get(order, (np.empty(0, np.uint64), none, none))
            by_code = np.argsort(codes)
            codes, counts, totals = codes[by_code], counts[by_code], totals[by_code]
            first = _starts(codes >> np.uint64(8))
            ruled_out = np.zeros(len(first), np.int64)
            if order and len(codes):
                below = np.searchsorted(shorter[0], codes & np.uint64((1 << 8 * order) - 1))
                ruled_out = np.add.reduceat(np.append(shorter[1], 0)[below], first)
            self.orders.append(_Order(codes, np.log10(counts), codes[first] >> np.uint64(8), totals[first],
                                      np.add.reduceat(counts, first) if len(codes) else none,
                                      np.diff(np.append(first, len(codes))), ruled_out))
            shorter = codes, counts

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each code's last byte after the bytes before it."""
        return self.look_up(codes)[0]

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each code's last byte, and whether all contexts were there that it was looked for in."""
        out, at, sure = np.zeros(len(codes)), np.arange(len(codes)), np.ones(len(codes), bool)
        gone, known = np.zeros(len(codes)), np.zeros(len(codes))  # occurrences and bytes that longer contexts have ruled out
        for order in range(ORDER, -1, -1):
            level = self.orders[order]
            if not len(level.codes):
                sure[at] = False
                continue
            own = codes[at] & np.uint64((1 << 8 * (order + 1)) - 1)
            context = np.minimum(np.searchsorted(level.contexts, own >> np.uint64(8)), len(level.contexts) - 1)
            there = level.contexts[context] == own >> np.uint64(8)
            sure[at[~there]] = False
            seen = np.flatnonzero(there)
            context = context[seen]
            escapes = level.total[context] - level.kept[context] + level.known[context] - known[seen]
            weight = level.kept[context] - gone[seen] + escapes
            node = np.minimum(np.searchsorted(level.codes, own[seen]), len(level.codes) - 1)
            found = level.codes[node] == own[seen]
            # Where nothing is left to predict, the next order decides alone.
            gain = np.where(found, level.logs[node], np.log10(np.maximum(escapes, 1))) - np.log10(np.maximum(weight, 1))
            out[at[seen]] += gain
            gone[seen], known[seen] = level.ruled_out[context], level.known[context]
            rest = np.ones(len(at), bool)
            rest[seen[found]] = False
            at, gone, known = at[rest], gone[rest], known[rest]
        out[at] -= np.log10(np.maximum(256 - known, 1))
        return out, sure

    def score(self, texts: list[bytes], unsure: list[np.ndarray] | None = None) -> np.ndarray:
        """Log10 probability of each text; texts come in lower case, at most 65,536 at a time.

        If ``unsure`` is given, bytes whose contexts aren't all there are left
        out and added to it: their codes, with the text's number in the lowest
        16 bits.
        """
        total = np.zeros(len(texts))
        for owners, codes in _portions(texts):
            both = codes << np.uint64(16) | owners
            both.sort()
            codes = both >> np.uint64(16)
            first = _starts(codes)
            times = np.diff(np.append(first, len(codes)))
            logs, sure = self.look_up(codes[first])
            if unsure is not None:
                unsure.append(both[np.repeat(~sure, times)])
                logs = np.where(sure, logs, 0)
            logs = np.repeat(logs, times)
            total += np.bincount((both & np.uint64(0xFFFF)).astype(np.int64), logs, len(texts))
        return total


class LanguageModel(NamedTuple):
    """A trained model: the byte contexts, the words' counts and sizes of the training text."""

    contexts: Broadcast  # the frequent ones
    short: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # all nodes of orders 0 and 1
    nodes: DataFrame | None  # all longest nodes by bucket, unless all contexts are frequent
    buckets: int
    frequent: Broadcast  # log10 probability of the frequent words
    words: DataFrame  # word, n
    tokens: int
    distinct: int
    texts: int


def _count_words(batches):
    counts: Counter[bytes] = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in _lowered(batch.column(0)):
            counts.update(text.split())
        if len(counts) > 500_000:
            yield rows()
            counts.clear()
    yield rows()


def train(docs: DataFrame) -> LanguageModel:
    """Learn from the column ``text`` of all rows of ``docs``; null counts as an empty text.

    Repeated rows count as often as they occur; other columns aren't used.
    Without any rows, all bytes and words are equally likely.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select("text")
    words = materialize(texts.mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = texts.agg(F.count(F.lit(1)).alias("texts"), F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), F.lit(0)).alias("bytes")).first()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    # The end of a text is a token, too.
    tokens, distinct = sums["n"] + size["texts"], sums["distinct"] + (size["texts"] > 0)

    parts, least = int(spark.conf.get("spark.sql.shuffle.partitions")), (size["bytes"] + size["texts"]) / NODES
    nodes = materialize(texts.mapInArrow(_count_bytes(parts), "bucket int, codes binary, counts binary").repartition(parts, "bucket")
                        .mapInArrow(_nodes_of(least, parts), "bucket int, order int, codes binary, counts binary, totals binary"), "contexts")
    found = {}
    for row in nodes.where("order > 1").toLocalIterator():
        found.setdefault(row["order"], []).append((np.frombuffer(row["codes"], np.uint64), *(np.frombuffer(row[c], np.int64) for c in ("counts", "totals"))))
    found = {order: tuple(map(np.concatenate, zip(*rows))) for order, rows in found.items()}
    pairs = nodes.where("order = 1").mapInArrow(_unpacked, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).collect()
    codes, counts = _summed(np.array([r["code"] for r in pairs], np.uint64), np.array([r["n"] for r in pairs], np.int64))
    for order in (1, 0):
        codes, counts, totals, _ = _shorter(codes, counts, order)
        found[order] = codes, counts, totals
    rest = nodes.where("bucket is not null").select("bucket", "codes", "counts") if least > 1 else None
    if rest is None:
        release(nodes)

    frequent = {r["word"].encode(): _word_log(r["n"], tokens, distinct) for r in words.where(F.col("n") >= max(1, tokens / WORDS)).toLocalIterator()}
    context = spark.sparkContext
    return LanguageModel(context.broadcast(ByteModel(found)), {order: found[order] for order in (0, 1)}, rest, parts, context.broadcast(frequent), words, tokens, distinct, size["texts"])


def _word_log(n: int, tokens: int, distinct: int) -> float:
    """Log10 of a word's share of all tokens, where each word and one unknown get 0.1 more."""
    return float(np.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1))))


def _look_up(short: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """A function that scores the codes asked of each bucket; the bucket's nodes, which have no ``row``, come before them."""

    def run(batches):
        bucket, nodes, model = None, [], None
        for batch in batches:
            for own, row, codes, counts in zip(*(batch.column(c).to_pylist() for c in ("bucket", "row", "codes", "counts"))):
                if own != bucket:
                    bucket, nodes, model = own, [], None
                if row is None:
                    nodes.append((np.frombuffer(codes, np.uint64), np.frombuffer(counts, np.int64)))
                    continue
                if model is None:
                    longest, levels = tuple(map(np.concatenate, zip(*nodes))) if nodes else (np.empty(0, np.uint64), np.empty(0, np.int64)), dict(short)
                    for order in range(ORDER, 1, -1):
                        *levels[order], _ = longest = _shorter(*longest[:2], order)
                    nodes, model = [], ByteModel(levels)
                asked = np.frombuffer(codes, np.uint64)
                text = (asked & np.uint64(0xFFFF)).astype(np.int64)
                logs = np.bincount(text, model.logs(asked >> np.uint64(16)))
                yield pa.RecordBatch.from_pylist([{"row": row, "bucket": own, "logs": logs.tobytes()}], ANSWERS)

    return run


def _sum_up(answers: pa.Table) -> pa.Table:
    """What the buckets add to the scores of the texts from number ``row`` on, summed in the order of buckets."""
    answers = answers.sort_by("bucket")
    logs = [np.frombuffer(a, np.float64) for a in answers["logs"].to_pylist()]
    total = np.zeros(max(map(len, logs)))
    for own in logs:
        total[:len(own)] += own
    return pa.table({"row": answers["row"][0].as_py() + np.arange(len(total)), "more_score": total})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score, score.

    Texts are read in lower case (A-Z only), whole, with null as an empty
    text.  ``score`` is the byte model's log10 probability of the text.
    ``base_score`` is that of its words, drawn independently by their counts,
    and of its end; ``n_tokens`` counts these tokens and ``n_known`` those that
    occur in the training text.  Rows that share a doc_id, or have none, are
    scored one by one; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    tokens, distinct = model.tokens, model.distinct
    end = _word_log(model.texts, tokens, distinct)
    contexts, frequent, buckets, whole = model.contexts, model.frequent, model.buckets, model.nodes is None

    def scored(batches):
        known = frequent.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part, rows = batch.slice(at, 1024), []
                texts, unsure = _lowered(part.column("text")), None if whole else []
                scores = contexts.value.score(texts, unsure).tolist()
                for row, doc_id, text, score in zip(part.column("row").to_pylist(), part.column("doc_id").to_pylist(), texts, scores):
                    words = text.split()
                    logs = list(map(known, words))
                    rare = Counter(w for w, log in zip(words, logs) if log is None) if None in logs else {}
                    rows.append((row, doc_id, len(words) + 1, len(words) - sum(rare.values()) + (model_texts > 0), sum(filter(None, logs)) + end, score,
                                 [{"word": w.decode(), "n": n} for w, n in rare.items()], None, None))
                if unsure:
                    codes, start = np.concatenate(unsure), part.column("row")[0].as_py()
                    rows += [(start, *[None] * 6, bucket, codes[own].tobytes()) for bucket, own in _dealt(codes >> np.uint64(16), buckets)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCORED)], schema=SCORED)

    model_texts = model.texts
    # Rows of a partition have consecutive numbers.
    ids = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = materialize(ids.mapInArrow(scored, SCORED_DDL), "scored-texts")
    every = found.where("bucket is null")
    rare = every.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(tokens + 0.1 * (distinct + 1)))
    more = rare.join(model.words, "word", "left").select(
        "row", (F.col("times") * log).alias("more"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("more_known"), F.lit(0.0).alias("more_score"))
    if model.nodes is not None:
        asked = found.where("bucket is not null").select("bucket", "row", "codes", F.lit(None).cast("binary").alias("counts"))
        nodes = model.nodes.select("bucket", F.lit(None).cast("long").alias("row"), "codes", "counts")
        answers = (nodes.unionByName(asked).repartition(buckets, "bucket").sortWithinPartitions("bucket", F.asc_nulls_first("row"))
                   .mapInArrow(_look_up(model.short), "row long, bucket int, logs binary").groupBy("row").applyInArrow(_sum_up, "row long, more_score double"))
        more = more.unionByName(answers.select("row", F.lit(0.0).alias("more"), F.lit(0).cast("long").alias("more_known"), "more_score"))
    more = more.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "more_known", "more_score")))
    return every.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
