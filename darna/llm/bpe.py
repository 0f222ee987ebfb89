"""Streaming byte-pair encoding and decoding.

Ordinary BPE applies its merges in order of rank over a whole word.  The same
tokens come out left to right: every prefix of a word has exactly one
encoding, and it extends the encoding of a shorter prefix by one token that
*fits* the token before it (no merge across their border would have come
first).  So the encoder only needs the last token of the most recent
prefixes - as many as the longest token has symbols - and can emit a token as
soon as all of these agree on it.  Memory stays constant for words of any
length.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from darna.llm.shingles import in_slices

_ENDS = 0x100000  # added to the code of a word's last symbol
# How the tokenizer files split lower-case ASCII text into words; other text is left to the files' own rules.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


class MergeTable:
    """Vocabulary and ranked merges of a word-end BPE tokenizer file."""

    def __init__(self, path: str, remember: int = 200_000):
        self.remember = remember
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.end = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = [(self._packed(a), self._packed(b)) for a, b in merges]
        self.rank = {pair: rank for rank, pair in reversed(list(enumerate(pairs)))}
        self.parts = {a + b: (a, b) for a, b in reversed(pairs)}
        self.ids = {self._packed(t): i for t, i in vocab.items() if t not in self.special}
        # A token that starts further back than this can't end at the next symbol: the encoder's lookahead.
        self.lookahead = max(map(len, self.parts), default=1)
        self._fits: dict[tuple[str, str], bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()

    def _packed(self, token: str) -> str:
        """One character per symbol: the last symbol and the word-end mark become one."""
        if self.end and token.endswith(self.end) and token != self.end:
            token = token[:-len(self.end)]
            return token[:-1] + chr(ord(token[-1]) + _ENDS)
        return token

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces at one edge while ``token`` is built, smallest first, each with the rank that ends it."""
        if known := self._edges[side].get(token):
            return known
        whole, out = token, [(token, float("inf"))]
        while token in self.parts:
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]
            out.append((token, until))
        self._edges[side][whole] = out[::-1]
        return self._edges[side][whole]

    def fits(self, left: str, right: str) -> bool:
        """Whether BPE keeps the border between two neighbouring tokens."""
        known = self._fits.get((left, right))
        if known is None:
            lefts, rights, i, j, known = self._edge(left, 1), self._edge(right, 0), 0, 0, True
            while known:
                (a, a_until), (b, b_until) = lefts[i], rights[j]
                across = self.rank.get((a, b), float("inf"))
                # At equal rank the leftmost pair merges first.
                if across < a_until and across <= b_until:
                    known = False
                elif a_until <= b_until:
                    i += 1
                else:
                    j += 1
                if i == len(lefts) or j == len(rights):
                    break
            if len(self._fits) >= self.remember:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def tokens(self, word: str) -> Iterator[int]:
        """Ids of one word of packed symbols, emitted once no continuation can change them."""
        last, done, known = [""], 0, self._fits  # last[n]: final token of the prefix of done + n symbols
        for end, token in self.automaton.iter(word):  # the vocabulary's tokens by where they end
            at = end + 1 - done
            if at < len(last):
                continue  # the encoding of this prefix is known already
            before = last[at - len(token)]
            fits = not before or known.get((before, token))
            if fits or fits is None and self.fits(before, token):
                last.append(token)
                if at >= 8 * self.lookahead:
                    agreed = self._agreed(last)
                    yield from self._path(last, agreed)
                    last, done = ["", *last[agreed + 1:]], done + agreed
        if done + len(last) <= len(word):
            raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
        yield from self._path(last, len(last) - 1)

    def _agreed(self, last: list[str]) -> int:
        """Where the encodings of all prefixes that a later token can follow still were the same."""
        live = set(range(len(last) - self.lookahead, len(last)))
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(furthest - len(last[furthest]))
        return live.pop()

    def _path(self, last: list[str], end: int) -> Iterator[int]:
        out = []
        while end > 0:
            out.append(self.ids[last[end]])
            end -= len(last[end])
        return reversed(out)


class Encoder:
    """Texts to ids, with a bounded memory of words seen before.

    The tokenizer file's own rules normalise the text and split it into
    words; none of them looks across a blank.
    """

    def __init__(self, path: str, remember: int = 250_000):
        self.table, self.remember = MergeTable(path, min(remember, 200_000)), remember
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Only the file's rules for normalising and splitting are used, so its vocabulary needn't be held twice.
        self.rules = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.known: dict[str, bytes] = {}  # pieces between blanks
        self.words: dict[str, bytes] = {}
        self.special = re.compile("(" + "|".join(map(re.escape, self.table.special)) + ")")

    def _ids(self, piece: str) -> bytes:
        """Ids of a piece of text that holds no blank, packed."""
        out = []
        for part in self.special.split(piece) if "<" in piece else (piece,):
            if part in self.table.special:
                out.append(struct.pack("<I", self.table.special[part]))
                continue
            if part.isascii() and part.isprintable():
                words = _ASCII_WORDS.findall(part.lower())
            else:
                words = [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
            for word in words:
                ids = self.words.get(word)
                if ids is None:
                    tokens = list(self.table.tokens(word[:-1] + chr(ord(word[-1]) + (_ENDS if self.table.end else 0))))
                    ids = self.words[word] = struct.pack(f"<{len(tokens)}I", *tokens)
                out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        known, pieces = self.known, text.replace("\n", " ").split(" ")
        for piece in set(pieces).difference(known):
            known[piece] = self._ids(piece)
        out = b"".join(map(known.__getitem__, pieces))
        if len(known) > self.remember:
            known.clear()
        if len(self.words) > self.remember:
            self.words.clear()
        return out


class Decoder:
    """Ids to text, a few at a time; the state is an unfinished UTF-8 character and whether a token came before."""

    def __init__(self, pieces: list[bytes], separator: bytes = b" "):
        self.pieces, self.separator = pieces, separator
        self.reset()

    def reset(self) -> None:
        self.started, self.utf8 = False, codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: Iterable[int]) -> str:
        """Text that these further ids complete."""
        data = self.separator.join(map(self.pieces.__getitem__, ids))
        if self.started and data:
            data = self.separator + data
        self.started |= bool(data)
        return self.utf8.decode(data)

    def finish(self) -> str:
        rest = self.utf8.decode(b"", True)
        self.reset()
        return rest

    def decode(self, packed: bytes, step: int = 65_536) -> str:
        ids = np.frombuffer(packed, "<u4")
        parts = [self.push(ids[at:at + step].tolist()) for at in range(0, len(ids), step)]
        return "".join([*parts, self.finish()])


def vocabulary(path: str) -> list[bytes]:
    """The vocabulary strings of a tokenizer file by id; unused ids have none."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        pieces[number] = token.encode()
    return pieces


_tools: dict[tuple[str, str], object] = {}


def _tool(kind: str, path: str):
    """The encoder or decoder of a tokenizer file, built once in each Python worker; a small encoder remembers fewer words."""
    if (kind, path) not in _tools:
        if kind == "encoder":
            _tools[kind, path] = Encoder(path)
        elif kind == "small encoder":
            _tools[kind, path] = Encoder(path, remember=50_000)
        else:
            _tools[kind, path] = Decoder(vocabulary(path))
    return _tools[kind, path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; every node has the folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text as packed little-endian unsigned 32-bit integers; null counts as empty.

    Strings of special tokens in a text become these tokens, no others are
    added, and nothing is cut or padded.
    """
    @F.arrow_udf("binary")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        encoder = _tool("encoder", path)
        return in_slices(lambda part: pa.array([encoder.encode(t.as_py()) for t in part], pa.binary()), texts)

    return bpe_encode(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """Text of packed token ids: the tokens' vocabulary strings, joined by blanks; null counts as empty."""
    @F.arrow_udf("string")
    def bpe_decode(packed: pa.Array) -> pa.Array:
        decoder = _tool("decoder", path)
        return in_slices(lambda part: pa.array([decoder.decode(p.as_py()) for p in part], pa.string()), packed)

    return bpe_decode(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, path: str) -> Column:
    """Token ids of a text, packed as by ``encode``, and the text that they decode to: struct<ids, decoded>.

    One Python worker does both, so an executor holds the vocabulary once for each core.
    It takes less memory than ``encode`` and more time.
    """
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])

    @F.arrow_udf("struct<ids:binary, decoded:string>")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = _tool("small encoder", path), _tool("decoder", path)

        def both(part: pa.Array) -> pa.Array:
            ids = [encoder.encode(t.as_py()) for t in part]
            return pa.array([{"ids": i, "decoded": decoder.decode(i)} for i in ids], kind)

        return in_slices(both, texts)

    return bpe_round_trip(F.coalesce(text, F.lit("")))
