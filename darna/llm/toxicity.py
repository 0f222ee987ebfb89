"""Score texts for toxicity with a counterfactually regularised linear model.

A text's features are its distinct words and their first four to eight bytes,
hashed, so that inflected forms share evidence.  Training keeps the features that tell the
classes apart best and fits a logistic model to them.  Beside the usual loss,
it swaps identity terms in the labelled texts - "women" for "men", and so on -
and penalises any change of score, so a neutral mention of a group doesn't
count against a text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darna.llm.decontamination import words_of

# Neutral names of groups of people in English, German, French and Spanish.  The terms of a line are swapped for each other.
IDENTITY_TERMS = """
women men woman man female male girls boys transgender nonbinary
gay lesbian straight bisexual queer heterosexual homosexual
muslim christian jewish hindu buddhist catholic atheist sikh muslims christians jews hindus
african american asian european mexican arab chinese indian immigrant immigrants refugee refugees foreigners
black white brown
blind deaf disabled autistic elderly old young
frauen männer frau mann mädchen jungen weiblich männlich
schwul lesbisch bisexuell homosexuell heterosexuell
muslime christen juden buddhisten katholiken atheisten muslimisch christlich jüdisch
afrikaner europäer asiaten araber türken polen ausländer flüchtlinge einwanderer migranten
schwarze weiße
blinde gehörlose behinderte autisten alte junge
femmes hommes femme homme filles garçons
lesbienne bisexuel homosexuel hétérosexuel
musulmans chrétiens juifs hindous bouddhistes catholiques athées
africains européens asiatiques arabes étrangers réfugiés immigrés
noirs blancs
aveugles sourds handicapés autistes vieux jeunes
mujeres hombres mujer hombre chicas chicos
lesbiana bisexual homosexual heterosexual
musulmanes cristianos judíos hindúes budistas católicos ateos
africanos europeos asiáticos árabes extranjeros refugiados inmigrantes
negros blancos
ciegos sordos discapacitados autistas viejos jóvenes
"""
_KINDS = [line.encode().split() for line in IDENTITY_TERMS.strip().splitlines()]
PREFIXES = (4, 5, 6, 7, 8)
FEATURES = 1 << 22


def features(word: bytes) -> list[int]:
    """Hashes of the word itself, marked as whole, and of its beginnings."""
    return [zlib.crc32(f) % FEATURES for f in (word + b" ", *(word[:n] for n in PREFIXES if len(word) >= n))]


@dataclass
class ToxicityModel:
    """Weights by feature, and the score in log-odds of a text without any."""

    weights: dict[int, float]
    bias: float

    def __post_init__(self):
        self._words: dict[bytes, float] = {}

    def score(self, text: str) -> float:
        """Probability that the text is toxic, from all of its distinct words."""
        words, known = set(words_of(text)), self._words
        for word in words.difference(known):
            known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        total = self.bias + sum(map(known.__getitem__, words))
        if len(known) > 250_000:
            known.clear()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(rows: list[tuple[str, int]], keep: int = 1000, swap_penalty: float = 1.0, shrink: float = 0.002,
        steps: int = 150) -> ToxicityModel:
    """Fit the model to (text, label) rows; without rows of both classes it scores every text by their share."""
    labels = np.array([y for _, y in rows], np.float64)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, 4.0 * (2 * labels.mean() - 1) if len(labels) else -4.0)
    terms = {t for kind in _KINDS for t in kind}
    seen, toxic, mentions, columns = np.zeros(FEATURES), np.zeros(FEATURES), Counter(), []
    for text, y in rows:
        words = set(words_of(text))
        mentions.update(words & terms)
        columns.append(np.array([f for w in words for f in features(w)], np.int32))
        here = np.unique(columns[-1])
        seen[here] += 1
        toxic[here] += y
    # How much more or less often than by chance the toxic texts have each feature.
    share = labels.mean()
    strength = np.abs(toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    chosen = np.argsort(-strength, kind="stable")[:keep]
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))

    x = np.zeros((len(rows), len(chosen)), np.float32)
    for row, c in enumerate(columns):
        at, n = np.unique(place[c], return_counts=True)
        x[row, at[at >= 0]] = n[at >= 0]
    scale = np.sqrt((x ** 2).mean(0)) + 1e-3
    x /= scale
    swaps = _swaps(mentions, len(rows), place, len(chosen)) / scale

    # Proximal gradient steps with momentum; classes weigh the same.
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (weight.astype(np.float32) * (x @ v)) + swap_penalty * (swaps.T @ (swaps @ v))
        v /= (size := np.linalg.norm(v) + 1e-12)
    rate = 1 / (0.3 * size + 2 * swap_penalty * size + 0.25)
    w, last, bias = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.0
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - last)
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32) + bias, -30, 30))) - labels)
        moved = ahead - rate * (x.T @ error.astype(np.float32) + 2 * swap_penalty * (swaps.T @ (swaps @ ahead)))
        last, w = w, np.sign(moved) * np.maximum(np.abs(moved) - rate * shrink, 0)
        bias -= error.sum()
    # Classes weigh the same above, so scores run low for mild cases: let one clean text in a thousand reach one half.
    clean = np.quantile(x[labels == 0] @ w.astype(np.float32) + bias, 0.999)
    bias += max(0.0, -float(clean))
    return ToxicityModel({int(i): float(a) for i, a in zip(chosen, w / scale, strict=True) if a}, float(bias))


def _swaps(mentions: Counter, texts: int, place: np.ndarray, size: int) -> np.ndarray:
    """Changes of the features when one identity term is swapped for the next of its kind.

    One row for each swap, weighted by the root of the share of texts it applies to.
    """
    rows = []
    for terms in _KINDS:
        for n, term in enumerate(terms):
            if mentions[term]:
                change = np.zeros(size)
                for word, sign in ((term, -1), (terms[(n + 1) % len(terms)], 1)):
                    at = place[features(word)]
                    np.add.at(change, at[at >= 0], sign)
                rows.append(change * np.sqrt(mentions[term] / texts))
    return np.array(rows).reshape(-1, size)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, **options) -> ToxicityModel:
    """Fit the model to labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about ``max_rows`` labelled documents are used, chosen by a hash
    of doc_id; labels other than 0 and 1 aren't used, and a null text counts
    as empty.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    found = labels.count()
    # The sampled ids are few, whatever the size of the tables, so the documents aren't shuffled.
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, max_rows / max(found, 1)) * (1 << 20)))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id").orderBy("doc_id", "toxic", "text")
    return fit([(r["text"], r["toxic"]) for r in rows.toLocalIterator()], **options)


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of each whole text, from 0 to 1; null counts as empty."""
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return toxicity(F.coalesce(text, F.lit("")))
