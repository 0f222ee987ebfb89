"""Identify the language of web pages from several kinds of evidence.

The text gives a likelihood for each language, from frequencies of three-byte
pieces in documents whose language is known.  Pages also declare a language in
their markup, name one in their address, and share a host with other pages.
How far each of these can be trusted is counted over all pages; host shares
are smoothed by those of the domain, and these by the shares of all pages.
Bayes' rule combines them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darna.llm.url_filter import host_of, path_of
from darna.session import materialize

GRAMS = 1 << 15
# What is left open reaches to the end of the page, as in browsers; so no part of a page is searched twice.
MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
DECLARED = r"""(?is)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b"""
# Neighbouring pieces of text depend on each other, so a long text counts as this many independent ones at most.
EFFECTIVE = 40
HOST_WEIGHT, DOMAIN_WEIGHT = 5.0, 20.0


def grams(text: bytes) -> np.ndarray:
    """Hashes of all three-byte pieces of a text without its ASCII case, digits and punctuation."""
    data = np.frombuffer(b" " + b" ".join(text.lower().translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    return (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)


_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each piece occurs in each language: lang, gram, n, over all ``docs`` (lang, text)."""
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                counts = total.setdefault(lang.as_py(), np.zeros(GRAMS, np.int64))
                counts += np.bincount(grams(text.as_py().encode()), minlength=GRAMS)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])], ["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order, and the log-probability of each piece in each."""
    rows = gram_counts(docs).collect()  # at most GRAMS for each language
    langs = sorted({r["lang"] for r in rows})
    counts = np.full((len(langs), GRAMS), 0.5)
    for r in rows:
        counts[langs.index(r["lang"]), r["gram"]] += r["n"]
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def _text_evidence(html: Column, langs: list[str], model: np.ndarray) -> Column:
    """Log-likelihood of a page's text in each language, relative to the best; all 0 without text."""
    shared = model.astype(np.float32)

    @F.arrow_udf("array<double>")
    def evidence(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            found = grams(MARKUP.sub(" ", page.as_py()).encode())
            score = shared[:, found].mean(1) * min(len(found), EFFECTIVE) if len(found) > 2 else np.zeros(len(langs))
            out.append((score - score.max()).tolist())
        return pa.array(out, pa.list_(pa.float64()))

    return evidence(F.coalesce(html, F.lit("")))


def _shares(votes: DataFrame, keys: list[str], langs: list[str]) -> DataFrame:
    """Number of pages of each language for each value of the keys, as an array in the order of ``langs``."""
    return votes.groupBy(*keys).agg(F.array(*[F.count_if(F.col("vote") == n).cast("double") for n in range(len(langs))]).alias("votes"))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Add lang, confidence, text_lang, declared_lang and address_lang to ``pages`` (url, html).

    ``docs`` (lang, text) are documents of known language.  ``lang`` is the
    likeliest language with all evidence and ``confidence`` its probability;
    the others are what single sources say, null where they say nothing.  A
    page without text is judged by the rest, one without any evidence by the
    shares of all pages; ties go to the first language in alphabetical order.
    Without documents of known language, ``lang`` is null.  Columns with the
    names of the new ones are replaced.
    """
    langs, model = fit(docs)
    if not langs:
        return pages.withColumns({c: F.lit(None).cast(t) for c, t in
                                  {"lang": "string", "confidence": "double", "text_lang": "string", "declared_lang": "string", "address_lang": "string"}.items()})
    names = F.array(*map(F.lit, langs))
    url, host = F.col("url"), host_of(F.col("url"))
    places = F.concat(F.split(path_of(url), "[/_.-]"), F.split(host, r"\."))
    seen = pages.withColumns({
        "_text": _text_evidence(F.col("html"), langs, model),
        "_declared": F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)),
        "_address": F.coalesce(F.get(F.array_intersect(places, names), F.lit(0)), F.lit("")),
        "_host": host, "_domain": F.regexp_extract(host, r"[^.]*\.?[^.]*$", 0)})
    seen = materialize(seen, "page-evidence")
    # Only a text that clearly speaks for one language has a vote in what the other evidence is worth.
    clear = F.size(F.filter("_text", lambda v: v > -3)) == 1
    votes = seen.select("_declared", "_address", "_host", "_domain", F.when(clear, F.array_position("_text", F.lit(0.0)) - 1).alias("vote")).where("vote is not null")

    def told(column: str) -> Column:
        """Log-probability of what a source says, in each language; one table row for each thing it says."""
        rows = [r for r in _shares(votes.withColumn("said", F.when(F.col(column).isin(langs), F.col(column)).otherwise("")), ["said"], langs).collect()]
        counts = {said: np.ones(len(langs)) for said in ["", *langs]} | {r["said"]: np.array(r["votes"]) + 1 for r in rows}
        total = sum(counts.values())
        table = F.create_map(*[F.lit(x) for said, n in counts.items() for x in (said, np.log(n / total).tolist())])
        return F.coalesce(table[F.col(column)], table[F.lit("")])

    overall = np.array(_shares(votes, [], langs).first()["votes"]) + 1
    overall = F.array(*map(F.lit, (overall / overall.sum()).tolist()))
    domains = _shares(votes, ["_domain"], langs).withColumnRenamed("votes", "_in_domain")
    hosts = (_shares(votes, ["_host", "_domain"], langs).withColumnRenamed("votes", "_in_host").join(domains, "_domain").drop("_domain"))

    def smoothed(counts: Column, above: Column, weight: float) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, above, lambda n, p: (n + weight * p) / (total + weight))

    own = F.when(clear, F.array_position("_text", F.lit(0.0)) - 1).otherwise(-1)
    # A page's own vote doesn't count for its host.
    others = [F.transform(F.coalesce(c, F.array_repeat(F.lit(0.0), len(langs))), lambda n, i: n - F.when(i == own, 1.0).otherwise(0.0)) for c in ("_in_host", "_in_domain")]
    others = [F.transform(o, lambda n: F.greatest(n, F.lit(0.0))) for o in others]
    prior = smoothed(others[0], smoothed(others[1], overall, DOMAIN_WEIGHT), HOST_WEIGHT)
    joined = seen.join(hosts, "_host", "left").withColumn("_prior", prior)
    score = F.zip_with(F.zip_with("_text", F.transform("_prior", lambda p: F.log(p)), lambda a, b: a + b),
                       F.zip_with(told("_declared"), told("_address"), lambda a, b: a + b), lambda a, b: a + b)
    joined = joined.withColumn("_score", score).withColumn("_best", F.array_max("_score"))
    total = F.aggregate(F.transform("_score", lambda v: F.exp(v - F.col("_best"))), F.lit(0.0), lambda a, b: a + b)
    new = joined.withColumns({
        "lang": F.get(names, (F.array_position("_score", F.col("_best")) - 1).cast("int")), "confidence": 1 / total,
        "text_lang": F.when(clear, F.get(names, (F.array_position("_text", F.lit(0.0)) - 1).cast("int"))),
        "declared_lang": F.nullif(F.col("_declared"), F.lit("")), "address_lang": F.nullif(F.col("_address"), F.lit(""))})
    return new.drop("_text", "_declared", "_address", "_host", "_domain", "_in_host", "_in_domain", "_prior", "_score", "_best")
