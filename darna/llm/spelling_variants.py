"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found by an index of variable-length grams.  At each
place of a word (with a mark at both ends) stands a gram: two letters, longer
as long as the shorter gram is frequent, so that common beginnings such as
``inter`` don't fill a list.  An edit only affects the grams that reach over
its place.  So of two grams that don't overlap, one edit affects one at most,
and the lists of these two hold all near words.  Each word merges the two
shortest such lists, and every word found there is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darna.session import materialize, release

LONGEST = 8
FREQUENT = 20_000  # a gram is frequent if more than one in so many grams of its length are this one
_RUNS = re.compile("[a-zÀ-ÿ]+")
GRAMS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("letters", pa.int64()), ("probe", pa.bool_()),
                   ("size", pa.int32()), ("place", pa.int32()), ("gram", pa.string())])
GRAMS_DDL = "word string, n bigint, letters bigint, probe boolean, size int, place int, gram string"


def count_words(docs: DataFrame) -> DataFrame:
    """How often each run of Latin letters occurs in the column ``text``: word, n.

    A-Z count as a-z, other letters as they are.  Null texts have no words.
    """
    def counted(batches):
        counts: Counter[str] = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(_RUNS.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _marked(word: str) -> str:
    return f"^{word}$"


def word_grams(marked: str, longest: int, frequent: dict[str, int]) -> list[str]:
    """The gram at each place of a marked word."""
    out = []
    for place in range(len(marked) - 1):
        end = min(place + longest, len(marked))
        size = 2
        while place + size < end and marked[place:place + size] in frequent:
            size += 1
        out.append(marked[place:place + size])
    return out


def shortest_lists(grams: list[str], frequent: dict[str, int]) -> tuple[int, int]:
    """Places of two grams that don't overlap and whose lists are short."""
    cost = [frequent.get(g, 0) for g in grams]
    after, best = [0] * len(grams), len(grams) - 1  # the cheapest gram from each place on
    for place in range(len(grams) - 1, -1, -1):
        best = place if cost[place] <= cost[best] else best
        after[place] = best
    pairs = ((cost[p] + cost[after[p + len(g)]], p, after[p + len(g)]) for p, g in enumerate(grams) if p + len(g) < len(grams))
    return min(pairs)[1:]


def _gram_counts(batches):
    """How often each gram occurs that a longer one could replace."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for word in map(_marked, batch.column(0).to_pylist()):
            counts.update(word[at:at + size] for size in range(2, LONGEST + 1) for at in range(len(word) - size + 1))
        if len(counts) > 500_000:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])
            counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words of ``words`` (word, n; distinct words of at least two letters): a, a_n, b, b_n, each pair once."""
    counts = materialize(words.select("word").mapInArrow(_gram_counts, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    sizes = counts.groupBy(F.char_length("gram").alias("size")).agg((F.sum("n") / FREQUENT).alias("least"))
    # At most FREQUENT grams of each length can be frequent.
    kept = counts.join(F.broadcast(sizes), F.char_length("gram") == F.col("size")).where("n > least")
    frequent = words.sparkSession.sparkContext.broadcast({r["gram"]: r["n"] for r in kept.select("gram", "n").toLocalIterator()})
    release(counts)

    def entries(batches):
        known = frequent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part, rows = batch.slice(at, 2000), []
                for word, n in zip(part.column("word").to_pylist(), part.column("n").to_pylist()):
                    marked, letters = _marked(word), 0
                    for letter in word:
                        letters |= 1 << (ord(letter) % 63)
                    # Words look for others of their own length and for shorter ones, so they are listed for both.
                    for size in (len(word), len(word) + 1):
                        grams = word_grams(marked, min(LONGEST, size // 2 + 1), known)
                        rows += [(word, n, letters, False, size, place, gram) for place, gram in enumerate(grams)]
                        if size > len(word):  # behind the edit, places count from the end
                            rows += [(word, n, letters, False, size, place - len(marked), gram) for place, gram in enumerate(grams)]
                        else:
                            left, right = shortest_lists(grams, known)
                            rows += [(word, n, letters, True, size, place, gram) for place, gram in
                                     ((left, grams[left]), (right, grams[right]), (right - len(marked), grams[right]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), GRAMS)], schema=GRAMS)

    lists = materialize(words.select("word", "n").mapInArrow(entries, GRAMS_DDL)
                        .select(F.xxhash64("size", "place", "gram").alias("list"), "probe", "word", "n", "letters"), "gram-lists")
    a, b = (lists.where(F.col("probe") == probe).select("list", *(F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "letters")))
            for side, probe in (("a", True), ("b", False)))
    longer = F.char_length("a_word") > F.char_length("b_word")
    found = (a.join(b, "list").where(longer | (F.col("a_word") > F.col("b_word")))
             .where(F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2)  # one edit changes two letters at most
             .where(F.levenshtein("a_word", "b_word", 1) == 1))
    pairs = found.select(F.col("a_word").alias("a"), "a_n", F.col("b_word").alias("b"), "b_n").dropDuplicates(["a", "b"])
    return pairs


def group_variants(words: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Map each spelling variant to its usual form: word, n, n_near, form, form_n, root.

    ``words`` (word, n) holds the words to compare: those of at least
    ``letters`` letters that occur at least ``least`` times count, others and
    null are left out, and rows that repeat a word are summed.  ``n_near`` is a
    word's number of near words.  Its ``form`` is the most frequent of them
    (of equally frequent ones the first in code-point order) if it occurs at
    least ``ratio`` times as often, else null.  ``root`` is where forms of
    forms end: the word itself if it has none.  Other columns aren't used.
    """
    if letters < 2 or ratio < 2:
        raise ValueError("words need two letters, and forms twice their variants' counts, at least")
    kept = materialize(words.where(F.char_length("word") >= letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                       .where(F.col("n") >= least), "words")
    pairs = materialize(near_pairs(kept), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("order"), F.col("b").alias("form")).alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("order"), F.col("a").alias("form")).alias("near")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    chosen = -F.col("best.order") >= ratio * F.col("n")
    out = materialize(kept.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, F.col("best.form")).alias("form"),
        F.when(chosen, -F.col("best.order")).alias("form_n")), "variants")
    # Counts grow by ``ratio`` with each step, so chains are short; each round doubles the steps taken.
    most = out.agg(F.max("n")).first()[0] or 1
    links = out.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)) + 1))):
        links = materialize(links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")), "roots")
    return out.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
