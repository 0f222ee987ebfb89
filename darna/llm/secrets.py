"""Find credentials in text: fixed rules, and a small convolutional network for what the rules miss.

Three rules find assignments to telling names, access keys and long
hexadecimal runs.  Beside them every long run of credential characters is a
candidate, which a character network judges together with the text around it.
The network learns from the candidates of all texts, labelled by the rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darna.session import bound_batches, materialize, release

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
BEFORE, INSIDE = 16, 48  # characters of context and of the candidate that the network sees
PART = 1 << 14  # windows that a task trains on at once

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS_DDL = "array<struct<kind:string, start:int, end:int>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed rules find, as (kind, start, end) in code points."""
    return [*(("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6),
            *(("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20),
            *(("hex", m.start(), m.end()) for m in HEX.finditer(text))]


def windows(text: str, candidates) -> np.ndarray:
    """Character codes before and within each (start, end): one row of BEFORE + INSIDE + 1 bytes.

    A longer candidate is cut into several rows by ``judge``, so all of it is seen.
    """
    out = np.zeros((len(candidates), BEFORE + INSIDE + 1), np.uint8)
    for row, (start, end) in enumerate(candidates):
        before = text[max(0, start - BEFORE):start].encode("latin-1", "replace")
        inside = text[start:min(end + 1, start + INSIDE + 1)].encode("latin-1", "replace")
        out[row, BEFORE - len(before):BEFORE] = list(before)
        out[row, BEFORE:BEFORE + len(inside)] = list(inside)
    return out


@dataclass
class SecretNet:
    """One convolution over character vectors, the strongest response of each filter, and a logistic output.

    ``sure`` is the lowest calibrated probability that counts as a finding.
    """

    letters: np.ndarray  # fixed vector of each character code
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    sure: float = 1.0

    WIDTH = 5

    def _patches(self, rows: np.ndarray) -> np.ndarray:
        x = self.letters[rows]
        return np.concatenate([x[:, n:x.shape[1] - self.WIDTH + 1 + n] for n in range(self.WIDTH)], 2)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(rows), 2048):
            peaks = np.maximum(self._patches(rows[at:at + 2048]) @ self.filters + self.offsets, 0)
            out.append(np.concatenate([peaks.max(1), peaks.mean(1)], 1) @ self.output + self.bias)
        return np.concatenate(out) if out else np.empty(0, np.float32)

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return self.calibrated(self.logits(rows))

    @classmethod
    def untrained(cls, random: np.random.Generator, filters: int = 24) -> SecretNet:
        size = 12 * cls.WIDTH
        return cls(random.normal(0, 1, (256, 12)).astype(np.float32), random.normal(0, size ** -0.5, (size, filters)).astype(np.float32),
                   np.zeros(filters, np.float32), np.zeros(2 * filters, np.float32), 0.0, sure=2.0)

    def learnt(self) -> np.ndarray:
        """All values that training changes, in one row."""
        return np.concatenate([self.filters.ravel(), self.offsets, self.output, [self.bias]]).astype(np.float32)

    def taught(self, learnt: np.ndarray) -> SecretNet:
        """This network with other learnt values."""
        ends = np.cumsum([self.filters.size, self.offsets.size, self.output.size])
        filters, offsets, output, bias = np.split(np.asarray(learnt, np.float32), ends)
        return replace(self, filters=filters.reshape(self.filters.shape), offsets=offsets, output=output, bias=float(bias[0]))


def fit(rows: np.ndarray, labels: np.ndarray, net: SecretNet | None = None, weights: tuple[float, float] = (1.0, 1.0), seed: int = 7) -> SecretNet:
    """Train on labelled windows, each of them once, on from ``net`` (by default an untrained network).

    ``weights`` are those of a window without and with a secret.  Before it is
    calibrated, a network takes nothing for a finding.
    """
    random = np.random.default_rng(seed)
    net = net or SecretNet.untrained(random)
    values = [net.filters.copy(), net.offsets.copy(), net.output.copy(), np.array([net.bias], np.float32)]
    net = replace(net, filters=values[0], offsets=values[1], output=values[2])
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    labels, half = np.asarray(labels, np.float32), len(net.offsets)
    weight = np.where(labels == 1, weights[1], weights[0]).astype(np.float32)
    batches = np.array_split(random.permutation(len(labels)), max(1, len(labels) // 128)) if len(labels) else []
    for step, batch in enumerate(batches, 1):
        patches = net._patches(rows[batch])
        raw = patches @ net.filters + net.offsets
        peaks = np.maximum(raw, 0)
        where, places = peaks.argmax(1), raw.shape[1]
        hidden = np.concatenate([peaks.max(1), peaks.mean(1)], 1)
        error = weight[batch] * (1 / (1 + np.exp(-np.clip(hidden @ net.output + values[3][0], -30, 30))) - labels[batch]) / len(batch)
        back = np.repeat((error[:, None] * net.output[half:] / places)[:, None], places, 1)
        np.put_along_axis(back, where[:, None], np.take_along_axis(back, where[:, None], 1) + (error[:, None] * net.output[:half])[:, None], 1)
        back *= raw > 0
        slopes = [np.tensordot(patches, back, ((0, 1), (0, 1))), back.sum((0, 1)), hidden.T @ error, np.array([error.sum()])]
        for value, slope, moment in zip(values, slopes, moments, strict=True):  # Adam
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope ** 2 - moment[1])
            value -= (0.005 * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return replace(net, bias=float(values[3][0]))


def labelled_windows(text: str) -> tuple[np.ndarray, list[int]]:
    """Candidates of a text, labelled by whether a rule finds a secret there."""
    spans, found = rule_spans(text), [m.span() for m in CANDIDATE.finditer(text)]
    return windows(text, found), [int(any(a < end and start < b for _, a, b in spans)) for start, end in found]


def _label(batches):
    """Every candidate's window, and whether a rule finds a secret there."""
    for batch in batches:
        for text in batch.column(0):
            found, labels = labelled_windows(text.as_py() or "")
            if labels:
                yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in found], pa.binary()), pa.array(labels, pa.int32())], ["seen", "secret"])


def _rows(seen: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(seen.to_pylist()), np.uint8).reshape(-1, BEFORE + INSIDE + 1)


def _learn(net: SecretNet, weights: tuple[float, float], seed: int):
    """A function that trains ``net`` on one part of the windows."""
    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("seen", "ascending"), ("secret", "ascending")])
        learnt = fit(_rows(part["seen"]), part["secret"].to_numpy(), net, weights, seed)
        return pa.table({"part": part["part"][:1], "n": [part.num_rows], "learnt": pa.array([learnt.learnt()], pa.list_(pa.float32()))})
    return run


def _respond(net: SecretNet):
    """A function that gives the network's output for every window."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("secret"), pa.array(net.logits(_rows(batch.column("seen"))), pa.float32())], ["secret", "logit"])
    return run


def train(docs: DataFrame, epochs: int = 8, recall: float = 0.99, seed: int = 7) -> SecretNet:
    """Fit the network to the candidates in all texts, labelled by the rules.

    Tasks train on about ``PART`` windows each, and after every epoch their
    networks are averaged.  A fifth of the windows is kept apart: it
    calibrates the probabilities and sets the threshold, the highest that
    still finds the share ``recall`` of its secrets.  Without secrets or
    without other candidates nothing counts as a finding.
    """
    # Tasks import this module as well, and would hold MLlib's modules in memory for nothing.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    bound_batches(docs.sparkSession)
    net = SecretNet.untrained(np.random.default_rng(seed))
    # Equal windows count once, so copied documents don't weigh more.
    found = docs.select("text").mapInArrow(_label, "seen binary, secret int").distinct()
    found = materialize(found.withColumn("held", F.pmod(F.xxhash64("seen", F.lit(seed)), F.lit(5)) == 0), "labelled-windows")
    sizes = {(r["held"], r["secret"]): r["count"] for r in found.groupBy("held", "secret").count().collect()}
    if len(sizes) < 4:
        release(found)
        return net
    n = sizes[False, 0] + sizes[False, 1]
    weights = 0.5 * n / sizes[False, 0], 0.5 * n / sizes[False, 1]
    parts = -(-n // PART)
    dealt = found.where("not held").select("seen", "secret", F.pmod(F.xxhash64("seen"), F.lit(parts)).alias("part"))
    for epoch in range(epochs):
        learnt = dealt.groupBy("part").applyInArrow(_learn(net, weights, seed + epoch), "part long, n long, learnt array<float>").collect()
        learnt.sort(key=lambda r: r["part"])
        net = net.taught(np.average([r["learnt"] for r in learnt], axis=0, weights=[r["n"] for r in learnt]))
    held = materialize(found.where("held").mapInArrow(_respond(net), "secret int, logit float"), "held-windows")
    line = LogisticRegression(featuresCol="z", labelCol="secret", regParam=0.01, standardization=False, maxIter=50).fit(
        held.select("secret", array_to_vector(F.array(F.col("logit").cast("double"))).alias("z")))
    net = replace(net, scale=max(0.05, float(line.coefficients[0])), shift=float(line.intercept))
    least = held.where("secret = 1").orderBy("logit").offset(int((1 - recall) * sizes[True, 1])).first()["logit"]
    release(found, held)
    return replace(net, sure=float(net.calibrated(np.float32([least]))[0]))


def judge(text: str, net: SecretNet) -> list[tuple[str, int, int]]:
    """All findings in a text by start, then kind: those of the rules, and candidates that the network is sure of."""
    spans = rule_spans(text)
    found = [m.span() for m in CANDIDATE.finditer(text)]
    parts = [(n, (at, end)) for n, (start, end) in enumerate(found) for at in range(start, max(start + 1, end - 15), INSIDE)]
    if parts:
        sure = net.probability(windows(text, [p for _, p in parts])) >= net.sure
        spans += [("model", *found[n]) for n in sorted({n for (n, _), s in zip(parts, sure, strict=True) if s})]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column, net: SecretNet) -> Column:
    """Findings in each whole text as an array of (kind, start, end), in code points; null has none."""
    @F.arrow_udf(SPANS_DDL)
    def secrets(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in judge(t.as_py(), net)] for t in texts], SPANS)

    return secrets(F.coalesce(text, F.lit("")))


def redact(text: Column, net: SecretNet, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mark``; findings that touch or overlap become one, null stays null."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py()
            pieces, at = [], 0
            for _, start, end in judge(value, net) if value else ():
                if start > at or not pieces:
                    pieces += [value[at:start], mark]
                at = max(at, end)
            out.append("".join(pieces) + value[at:] if pieces else value)
        return pa.array(out, pa.string())

    return redacted(text)
