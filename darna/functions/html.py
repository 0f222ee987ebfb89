"""Stored pages as element tables.

Each page is tokenised once, inside an Arrow-batched ``mapInArrow`` task,
into a flat array of its elements in document order.  An element carries its
tag, classes, attributes, its ancestors' positions, its normalised text and
its first direct text node.  Everything else (selectors, price cascades,
JSON-LD walks, link resolution) is expressed with Spark's array functions
over that array, so the Python step stays a small tokeniser.

Element text follows one rule: inner tags removed, entities decoded, runs of
ASCII white space collapsed to one space, trimmed.  U+00A0 and U+202F are
kept.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from darna.session import bound_batches

# The tokeniser runs inside Python workers, which need not have this package
# installed: ship this module's code with the task instead of a reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never hold content, so they are never left open.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}

ELEMENT = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("cls", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.ArrayType(T.StructType([T.StructField("k", T.StringType()),
                                                     T.StructField("v", T.StringType())]))),
    T.StructField("parent", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("anc", T.ArrayType(T.IntegerType())),
    T.StructField("text", T.StringType()),
    T.StructField("own", T.StringType()),
    T.StructField("data", T.StringType()),
])

ELEMENTS = pa.list_(pa.struct([
    ("i", pa.int32()), ("tag", pa.string()), ("cls", pa.list_(pa.string())),
    ("attrs", pa.list_(pa.struct([("k", pa.string()), ("v", pa.string())]))),
    ("parent", pa.int32()), ("end", pa.int32()), ("anc", pa.list_(pa.int32())),
    ("text", pa.string()), ("own", pa.string()), ("data", pa.string())]))

# Markup characters whose elements a task holds as Python objects at a time, unless one page has more.
PORTION = 1 << 18

_ASCII_WS = re.compile(r"[ \t\n\r\f]+")


def normalise_text(s: str) -> str:
    return _ASCII_WS.sub(" ", s).strip(" ")


class _Tokeniser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = []
        self.stack = []
        self.parts = []

    def _open(self, tag, attrs):
        seen = {}
        for k, v in attrs:
            if k not in seen:
                seen[k] = "" if v is None else v
        idx = len(self.elements)
        el = {"i": idx, "tag": tag, "cls": seen.get("class", "").split(),
              "attrs": [{"k": k, "v": v} for k, v in seen.items()],
              "parent": self.stack[-1] if self.stack else -1, "anc": list(self.stack),
              "end": idx, "own": None, "data": None}
        self.elements.append(el)
        self.parts.append([])
        return idx

    def parse_marked_section(self, i, report=1):
        """Browsers read sections such as ``<![if ...]>`` as comments; the parser would fail on unknown ones."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        idx = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(idx)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def _close(self, pos):
        last = len(self.elements) - 1
        for idx in self.stack[pos:]:
            self.elements[idx]["end"] = last
        del self.stack[pos:]

    def handle_endtag(self, tag):
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[pos]]["tag"] == tag:
                self._close(pos)
                return

    def handle_data(self, data):
        if not self.stack:
            return
        top = self.elements[self.stack[-1]]
        if top["own"] is None:
            top["own"] = data
        for idx in self.stack:
            self.parts[idx].append(data)


def tokenise(html: str | None) -> list[dict]:
    """Elements of one page in document order (see ``ELEMENT``)."""
    if html is None:
        return []
    p = _Tokeniser()
    p.feed(html)
    p.close()
    p._close(0)
    for el, parts in zip(p.elements, p.parts):
        raw = "".join(parts)
        el["text"] = normalise_text(raw)
        el["data"] = raw if el["tag"] == "script" else None
    return p.elements


def portions(batch: pa.RecordBatch, html_col: str):
    """Consecutive parts of a batch with about ``PORTION`` characters of markup each, or one longer page.

    A page's elements take many times its own size, so a whole batch of them
    would need more memory the more rows a task reads.
    """
    start = held = 0
    for n, size in enumerate(pc.utf8_length(batch.column(html_col)).to_pylist()):
        if n > start and held + (size or 0) > PORTION:
            yield batch.slice(start, n - start)
            start, held = n, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def with_elements(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the markup column by the page's ``elements`` array.

    Tokenising is the only Python step, so it should use every core: a page
    table read as fewer partitions than the cluster's parallelism (a small
    file is a single partition) is first spread round-robin over that many.
    Large tables already arrive in enough partitions and are left as read.
    """
    bound_batches(pages.sparkSession)
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        pages = pages.repartition(parallelism)
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + [T.StructField("elements", T.ArrayType(ELEMENT))])
    names = [f.name for f in keep]

    def run(batches):
        for batch in batches:
            for part in portions(batch, html_col):
                elements = []
                for key, html in zip(part.column(names[0]), part.column(html_col)):
                    try:
                        elements.append(tokenise(html.as_py()))
                    except Exception as error:
                        error.add_note(f"while reading the page with {names[0]} {key}")
                        raise
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(elements, ELEMENTS)], [*names, "elements"])

    return pages.mapInArrow(run, out_schema)


# Spark-side selectors over an ``elements`` array column.

def attr(e: Column, name: str) -> Column:
    """Value of attribute ``name`` of element ``e``, NULL when absent."""
    return F.try_element_at(F.filter(e["attrs"], lambda a: a["k"] == name), F.lit(1))["v"]


def select(elements: Column, tag: str | None = None, cls: str | None = None, cls_contains: str | None = None,
           where=None) -> Column:
    """Elements with the tag and class, in document order."""
    def pred(e):
        cond = F.lit(True)
        if tag is not None:
            cond = cond & (e["tag"] == tag)
        if cls is not None:
            cond = cond & F.array_contains(e["cls"], cls)
        if cls_contains is not None:
            cond = cond & F.exists(e["cls"], lambda c: c.contains(cls_contains))
        if where is not None:
            cond = cond & where(e)
        return cond
    return F.filter(elements, pred)


def first(arr: Column) -> Column:
    """First element of an array, NULL when it is empty."""
    return F.try_element_at(arr, F.lit(1))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not share sub-expressions inside lambda functions, so a
    selector used inside another selector's lambda would be re-evaluated for
    every element; binding it through a one-element array avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def index_of(arr: Column) -> Column:
    """Position ``i`` of the first element of an element array, NULL when empty."""
    return first(arr)["i"]


def at(elements: Column, i: Column) -> Column:
    """Element at position ``i`` (positions are 0-based)."""
    return F.try_element_at(elements, i + 1)


def within_any(elements: Column, tag: str, ancestor_tag: str, ancestor_cls: str) -> Column:
    """Elements ``tag`` having an ancestor ``ancestor_tag.ancestor_cls``, in document order.

    This is the CSS descendant selector ``ancestor_tag.ancestor_cls tag``:
    each element appears once, however many matching ancestors it has.
    """
    def pick(anc_ids):
        return select(elements, tag, where=lambda e: F.exists(e["anc"], lambda a: F.array_contains(anc_ids, a)))
    return let(F.transform(select(elements, ancestor_tag, cls=ancestor_cls), lambda d: d["i"]), pick)


def subtree(elements: Column, i: Column) -> Column:
    """The descendants of the element at position ``i``: a contiguous run in document order."""
    size = at(elements, i)["end"] - i
    return F.when(i.isNotNull() & (size > 0), F.slice(elements, i + 2, size)).otherwise(F.array().cast(T.ArrayType(ELEMENT)))


def below(elements: Column, i: Column, tag: str | None = None, cls: str | None = None,
          cls_contains: str | None = None) -> Column:
    """Descendants of the element at position ``i`` (a bound value) with the tag and class."""
    return select(subtree(elements, i), tag, cls, cls_contains)
