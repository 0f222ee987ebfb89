"""Fingerprints of documents by one-permutation MinHash.

Each word shingle is hashed once: the hash picks a bin and a rank, and a bin
keeps its lowest rank.  Empty bins copy a filled one, which a hash of the bin's
own number and of the attempt chooses, the same way in every document (optimal
densification).  A fingerprint keeps the lowest bits of each bin; comparing
two corrects for bins that agree by chance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darna.llm.shingles import in_portions, in_slices, mix, shingle_hashes

BINS, BITS = 512, 4
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _densified(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of a table of documents by bins; rows without any filled bin stay as they are."""
    some = np.flatnonzero((bins != _EMPTY).any(1))
    row, column = np.nonzero(bins[some] == _EMPTY)
    row, filled, attempt = some[row], bins.copy(), 0
    while len(row):
        attempt += 1
        donor = mix(column.astype(np.uint64) + np.uint64(attempt << 32)) % np.uint64(BINS)
        value = bins[row, donor]
        found = value != _EMPTY
        # The attempt goes into the copy, so copies of one bin differ.
        filled[row[found], column[found]] = mix(value[found] + np.uint64(attempt))
        row, column = row[~found], column[~found]
    return filled


def fingerprints(texts: list[bytes], width: int = 5) -> list[bytes | None]:
    """Packed fingerprints of UTF-8 texts; None for a text without words."""
    out = []
    for portion in in_portions(texts):
        hashes, offsets = shingle_hashes(portion, width)
        owner = np.repeat(np.arange(len(portion)), np.diff(offsets))
        bins = np.full((len(portion), BINS), _EMPTY)
        np.minimum.at(bins.reshape(-1), owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes >> np.uint64(9))
        low = (mix(_densified(bins)) & np.uint64(15)).astype(np.uint8)
        packed = low[:, ::2] << 4 | low[:, 1::2]
        out += [p.tobytes() if n else None for p, n in zip(packed, np.diff(offsets), strict=True)]
    return out


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text as hexadecimal digits: one for each of 512 bins.

    A text without words, or null, has the empty string.  Equal texts have
    equal fingerprints; so do texts that differ in ASCII case or white space.
    """
    @F.arrow_udf("binary")
    def one_permutation(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(fingerprints([t.as_py().encode() for t in part]), pa.binary()), texts)

    return F.lower(F.coalesce(F.hex(one_permutation(F.coalesce(text, F.lit("")))), F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, from 0 to 1.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    @F.arrow_udf("double")
    def agreeing(a: pa.Array, b: pa.Array) -> pa.Array:
        share = [np.mean(np.frombuffer(x.as_py(), np.uint8) == np.frombuffer(y.as_py(), np.uint8)) if len(x.as_py()) == len(y.as_py()) > 0 else 0.0
                 for x, y in zip(a, b, strict=True)]
        chance = 2.0 ** -BITS
        return pa.array(np.clip((np.array(share, np.float64) - chance) / (1 - chance), 0, 1), pa.float64())

    return F.when((one == "") & (other == ""), 1.0).otherwise(agreeing(F.encode(one, "UTF-8"), F.encode(other, "UTF-8")))


def _range_of(value: Column, borders: list[int]) -> Column:
    """How many of the ascending borders are not above a value.

    They are looked up by groups, then within one: comparing each row with
    hundreds of borders would leave much garbage in an executor's memory.
    """
    if not borders:
        return F.lit(0)
    width = math.isqrt(len(borders)) + 1
    groups = [borders[at:at + width] for at in range(0, len(borders), width)]

    def reached(among: Column) -> Column:
        return F.size(F.filter(among, lambda b: b <= value))

    group = reached(F.array(*(F.lit(g[0]) for g in groups)))
    within = F.element_at(F.array(*(F.array(*map(F.lit, g)) for g in groups)), F.greatest(group, F.lit(1)))
    return F.greatest(group - 1, F.lit(0)) * width + reached(within)


def with_next(docs: DataFrame, key: str, columns: dict[str, str], tie: str) -> DataFrame:
    """Add values of the row that follows in ascending order of ``key``; the first row follows the last.

    ``columns`` maps the new columns to expressions over the next row.  Rows
    with equal keys follow each other in order of ``tie``; a null key comes
    first.  The rows are dealt into ranges of the key, each ordered on its
    own; the first rows of a range are also sent to the one before it.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("long")
    cuts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted(set(docs.select(F.percentile_approx(order, [n / cuts for n in range(1, cuts)], 100 * cuts)).first()[0] or []))
    ranged = docs.withColumn("_key", order).withColumn("_range", _range_of(F.col("_key"), borders))
    # One row for each range.
    firsts = ranged.groupBy("_range").agg(F.min("_key").alias("k")).orderBy("_range").collect()
    before = {b["k"]: a["_range"] for a, b in zip([firsts[-1], *firsts[:-1]], firsts)} if firsts else {}
    guards = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_key")] if before else F.lit(None).cast("int")
    places = F.filter(F.array(F.struct(F.lit(0).alias("guard"), F.col("_range").alias("range")),
                              F.struct(F.lit(1).alias("guard"), guards.alias("range"))), lambda p: p["range"].isNotNull())
    dealt = ranged.withColumn("_place", F.explode(places))
    follows = Window.partitionBy("_place.range").orderBy("_place.guard", "_key", tie)
    return (dealt.withColumns({name: F.lead(F.expr(e)).over(follows) for name, e in columns.items()})
            .where("_place.guard = 0").drop("_key", "_range", "_place"))
