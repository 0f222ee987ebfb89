"""The byte model's probabilities against a plain version, and the word baseline against its formula."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from darna.llm import language_model
from darna.llm.language_model import END, ORDER

TRAINING = ["the cat sat on the mat", "The Hat é 😀", "", None, "the cat sat on the mat", "a\n b\t c " * 30]


def plain_log(counts: dict[bytes, Counter], context: bytes, byte: int) -> float:
    """Log10 probability of a byte: escape from context to shorter context, without the bytes already ruled out."""
    log, gone = 0.0, set()
    for start in range(len(context) + 1):
        here = {b: n for b, n in counts.get(context[start:], {}).items() if b not in gone}
        if here:
            weight = sum(here.values()) + len(here)
            if byte in here:
                return log + math.log10(here[byte] / weight)
            log += math.log10(len(here) / weight)
            gone |= here.keys()
    return log - math.log10(256 - len(gone))


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(spark.createDataFrame([(t, "old") for t in TRAINING], "text string, words string"))


def plain_counts() -> dict[bytes, Counter]:
    """How often each byte follows each context of the training texts."""
    counts: dict[bytes, Counter] = {}
    for text in TRAINING:
        whole = END * ORDER + (text or "").encode().lower() + END
        for at in range(ORDER, len(whole)):
            for back in range(ORDER + 1):
                counts.setdefault(whole[at - back:at], Counter())[whole[at]] += 1
    return counts


def test_scores_match_a_plain_version(model, monkeypatch):
    monkeypatch.setattr(language_model, "PORTION", 7)  # long texts are read in pieces
    counts = plain_counts()
    texts = [b"", b"the cat", b"the hat sat on a cat", "zebra é".encode(), bytes(random.Random(2).choices(b"thecas \n", k=300))]
    for text, score in zip(texts, model.contexts.value.score(texts), strict=True):
        whole = END * ORDER + text + END
        assert score == pytest.approx(sum(plain_log(counts, whole[at - ORDER:at], whole[at]) for at in range(ORDER, len(whole))))


def test_contexts_that_no_task_holds_count_as_well(spark, monkeypatch):
    monkeypatch.setattr(language_model, "NODES", 60)  # only contexts of the long training text are frequent
    model, counts = language_model.train(spark.createDataFrame([(t,) for t in TRAINING], "text string")), plain_counts()
    texts = ["", None, "the cat", "the hat sat on a cat", "a b\t c the mat", "zebra é", "a\n b\t c " * 400]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r.score for r in language_model.score_texts(rows, model).collect()}
    for doc_id, text in enumerate(texts):
        whole = END * ORDER + (text or "").encode() + END
        assert found[doc_id] == pytest.approx(sum(plain_log(counts, whole[at - ORDER:at], whole[at]) for at in range(ORDER, len(whole))))


def test_next_bytes_share_all_probability_also_where_rare_nodes_are_left_out():
    codes = np.concatenate([c for _, c in language_model._portions([t.encode() for t in ("abracadabra", "abrasive", "cadaver " * 9)])])
    nodes = {}
    for order in range(ORDER + 1):
        own, counts = np.unique(codes & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True)
        totals = np.array([counts[own >> np.uint64(8) == c].sum() for c in own >> np.uint64(8)])
        nodes[order] = tuple(c[counts >= 3] for c in (own, counts, totals))
    model = language_model.ByteModel(nodes)
    for context in (b"abrac", b"cadav", b"\xff\xff\xff\xffa", b"zzzzz", b"er ca"):
        after = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert (10 ** model.logs(after)).sum() == pytest.approx(1)


def test_words_follow_their_counts(spark, model, monkeypatch):
    words = Counter(w for t in TRAINING for w in (t or "").encode().lower().split())
    tokens, distinct = sum(words.values()) + len(TRAINING), len(words) + 1
    docs = [(1, "The cat  zebra zebra"), (1, "mat"), (2, None), (None, ""), (3, "b " * 5000)]
    rows = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, score string")
    few = model._replace(frequent=spark.sparkContext.broadcast({b"the": model.frequent.value[b"the"]}))  # all other counts are joined
    for known in (model, few):
        found = {(r.doc_id, r.n_tokens): r for r in language_model.score_texts(rows, known).collect()}
        assert len(found) == len(docs)
        for doc_id, text in docs:
            own = (text or "").encode().lower().split()
            row = found[doc_id, len(own) + 1]
            logs = [math.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1))) for n in [*(words[w] for w in own), len(TRAINING)]]
            assert row.base_score == pytest.approx(sum(logs)) and row.n_known == sum(w in words for w in own) + 1
    assert language_model.score_texts(rows.where("false"), model).count() == 0


def test_without_training_text_all_bytes_are_equally_likely(spark):
    none = language_model.train(spark.createDataFrame([], "text string"))
    row = language_model.score_texts(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), none).first()
    assert row.score == pytest.approx(-3 * math.log10(256)) and row.base_score == pytest.approx(0) and row.n_known == 0


def test_texts_like_the_training_text_score_higher(spark):
    pick = random.Random(4)
    def text():
        return " ".join(pick.choices(["water", "wine", "bread", "stone", "river"], k=40))
    model = language_model.train(spark.createDataFrame([(text(),) for _ in range(50)], "text string"))
    like, unlike = model.contexts.value.score([text().encode(), "".join(pick.choices("abcdefghij ", k=220)).encode()])
    assert like / 220 > -0.35 > unlike / 220
