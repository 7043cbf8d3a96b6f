"""Find runs of text that already start in an earlier document, at any corpus size.

A *unit* is a byte or a word; a *window* is ``WINDOW`` consecutive units of one
document. A unit is removed when a window covering it also starts in a document with a
smaller ``doc_id``. The work is spread so that no task ever holds all copies of a text:

0. Exact copies of a whole text are found by digest. Only the first of them is searched.
1. Documents are dealt into chunks of bounded size. Every window names one *anchor*:
   the smallest hash among its short unit runs. Equal windows have equal anchors, and
   neighbouring windows mostly share one, so few anchors describe a document.
2. Anchors are counted over all chunks (one row per anchor and chunk, however often a
   text is copied). Only anchors seen in two documents can belong to repeated text.
3. The text around those anchors, the *excerpts*, goes once per chunk to the task that
   owns the anchor. Windows of anchors shared by very many documents travel by the hash
   of the whole window instead, so a passage that a third of the corpus shares is
   spread over many tasks.
4. A *resolver* (a suffix sort or a phrase automaton) compares the excerpts' real text
   and says for every window which document has it first.
5. Each chunk applies those answers to its own documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 50
#: Documents that may share an anchor before its windows travel one by one.
CROWDED = 2_000
#: Windows of one excerpt at most; under WINDOW, so its first and last window cover it.
_EXCERPT = 32
#: Units hashed at a time.
_SLICE = 1 << 20
_COPY, _ANCHOR = -2, -1
_NO_ID = np.iinfo(np.int64).max
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY = np.uint64(0x100000001B3)
#: Anchors are shuffled with 48 bits; two that fall together only cost a comparison more.
_SHORT = np.uint64((1 << 48) - 1)

Resolver = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order carries no trace of the text."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def rolling(x: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every run of ``size`` values, by doubling the run length."""
    out, done, run, length = None, 0, x, 1
    while True:
        if size & length:
            if out is None:
                out = run
            else:
                tail = run[done:]
                n = min(len(out), len(tail))
                out = out[:n] * _power(length) + tail[:n]
            done += length
        if done == size:
            return out[: max(0, len(x) - size + 1)]
        run = run[:-length] * _power(length) + run[length:] if len(run) > length else run[:0]
        length *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_MULTIPLY), n, 1 << 64))


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    n, length = len(x) - size + 1, 1
    if n <= 0:
        return x[:0]
    while length * 2 <= size:
        x = np.minimum(x[:-length], x[length:])
        length *= 2
    return np.minimum(x[:n], x[size - length : size - length + n])


def byte_units(text: bytes) -> np.ndarray:
    """Hash value of every byte."""
    return _BYTE_VALUES[np.frombuffer(text, np.uint8)]


def word_units(text: bytes) -> np.ndarray:
    """Hash value of every word; ASCII white space parts words."""
    raw = np.frombuffer(text, np.uint8)
    space = np.concatenate(([True], _IS_SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1]).reshape(-1, 2)
    out, a = [np.zeros(0, np.uint64)], 0
    while a < len(edges):  # a block of words of at most _SLICE bytes, or one longer word
        b = max(a + 1, int(np.searchsorted(edges[:, 1], edges[a, 0] + _SLICE, "right")))
        lo = edges[a, 0]
        sums = np.zeros(edges[b - 1, 1] - lo + 1, np.uint64)
        power, inverse = _powers(len(sums))
        np.cumsum(_BYTE_VALUES[raw[lo : edges[b - 1, 1]]] * power[:-1], out=sums[1:])
        out.append(mix((sums[edges[a:b, 1] - lo] - sums[edges[a:b, 0] - lo]) * inverse[edges[a:b, 0] - lo]))
        a = b
    return np.concatenate(out)


_cached_powers: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's multiplier and of its inverse modulo 2**64."""
    if not _cached_powers or len(_cached_powers[0]) < n:
        factors = np.ones((2, max(n, 1 << 16)), np.uint64)
        factors[:, 1:] = [[_MULTIPLY], [np.uint64(pow(int(_MULTIPLY), -1, 1 << 64))]]
        _cached_powers[:] = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _cached_powers[0][:n], _cached_powers[1][:n]


class _Runs:
    """Neighbouring windows with one anchor, in a slice of the chunk: document number, first unit, windows, anchor."""

    def __init__(self, parts: list[tuple[int, int, np.ndarray]], gram: int):
        self._units = np.concatenate([p[2] for p in parts])
        anchor = sliding_min(mix(rolling(self._units, gram)) & _SHORT, WINDOW - gram + 1)
        sizes = np.array([len(p[2]) for p in parts])
        begin = np.cumsum(sizes) - sizes
        end = begin + sizes - WINDOW + 1  # windows from here on would reach into the next part
        new = np.ones(len(anchor), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        new[begin] = new[end[:-1]] = True
        at = np.flatnonzero(new)
        windows = np.diff(np.append(at, len(anchor)))
        part = np.searchsorted(begin, at, "right") - 1
        inside = at < end[part]
        self.at, self.windows, part = at[inside], windows[inside], part[inside]
        self.anchor = anchor[self.at]
        self.doc = np.array([p[0] for p in parts])[part]
        self.start = np.array([p[1] for p in parts])[part] + self.at - begin[part]

    @cached_property
    def _whole(self) -> np.ndarray:
        return rolling(self._units, WINDOW)

    def content(self, at: np.ndarray) -> np.ndarray:
        """Hash of the whole windows that begin at these units of the slice."""
        return mix(self._whole[at])


def _runs(texts: pd.Series, units: Callable[[bytes], np.ndarray], gram: int) -> Iterator[_Runs]:
    parts, size = [], 0
    for k, text in enumerate(texts):
        x = units(text)
        for a in range(0, len(x) - WINDOW + 1, _SLICE):
            parts.append((k, a, x[a : a + _SLICE + WINDOW - 1]))
            size += len(parts[-1][2])
            if size >= _SLICE:
                yield _Runs(parts, gram)
                parts, size = [], 0
    if parts:
        yield _Runs(parts, gram)


def _excerpts(w: _Runs, anchors: pd.DataFrame, limit: int, others: bool = False) -> pd.DataFrame:
    """Windows that travel together: doc, start, windows, key, excerpt.

    Windows of an anchor that more than ``limit`` documents share travel one by one. Only windows
    of the given ``anchors`` are listed, unless ``others`` asks for the rest too.
    """
    known = anchors["anchor"].to_numpy().view(np.uint64)
    found, crowded = np.zeros((2, len(w.anchor)), bool)
    if len(known):
        at = np.minimum(np.searchsorted(known, w.anchor), len(known) - 1)
        found = known[at] == w.anchor
        crowded = found & (anchors["docs"].to_numpy()[at] > limit)
    run = np.arange(len(found)) if others else np.flatnonzero(found)
    most = np.where(crowded, 1, _EXCERPT)
    pieces = -(-w.windows[run] // most[run])
    run = np.repeat(run, pieces)
    skip = (np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most[run]
    windows = np.minimum(w.windows[run] - skip, most[run])
    first = w.content(w.at[run] + skip)
    last = w.content(w.at[run] + skip + windows - 1)
    return pd.DataFrame({
        "doc": w.doc[run],
        "start": w.start[run] + skip,
        "windows": windows,
        "key": np.where(crowded[run], first, w.anchor[run]).view(np.int64),
        "excerpt": mix(first + mix(last + windows.astype(np.uint64)) * _ODD).view(np.int64),
    })


def chunked(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """``chunk, doc_id, text`` (UTF-8 bytes) with chunks of about ``chunk_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // chunk_bytes))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID)))
    return docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(n)).cast("int").alias("chunk"),
        doc_id.alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )


def exact_copies(chunks: DataFrame) -> DataFrame:
    """``chunk, doc_id, text_hash`` of rows whose whole text a document with a smaller id has."""
    digests = chunks.select("chunk", "doc_id", F.xxhash64("text").alias("text_hash"), F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Checkpointed, the join reads two plain tables, so Spark can split a very common text.
    first = first.filter("first < last").select(F.col("digest").alias("_digest"), "first").checkpoint()
    return digests.join(first, F.col("digest") == F.col("_digest")).filter("doc_id > first").select("chunk", "doc_id", "text_hash")


def text_hash(text: bytes) -> int:
    """The same number as Spark's ``xxhash64``; tells rows with one ``doc_id`` apart."""
    return int(np.uint64(xxhash.xxh64_intdigest(text, 42)).view(np.int64))


def _are_copies(part: pd.DataFrame, facts: pd.DataFrame) -> np.ndarray:
    """Which rows of a chunk are exact copies; others with the same ``doc_id`` may have text of their own."""
    copies = _of_kind(facts, _COPY)
    known = set(zip(copies["id"].tolist(), copies["value"].tolist(), strict=True))
    out = part["doc_id"].isin(copies["id"]).to_numpy(copy=True)
    for k in np.flatnonzero(out):
        out[k] = (int(part["doc_id"].iat[k]), text_hash(part["text"].iat[k])) in known
    return out


def mark_repeats(
    docs: DataFrame,
    units: Callable[[bytes], np.ndarray],
    split: Callable[[bytes], bytes | list[bytes]],
    join: Callable[[bytes | list[bytes]], bytes],
    gram: int,
    resolve: Resolver,
    finish: Callable[[bytes | list[bytes], np.ndarray], tuple],
    schema: str,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Mark every document's repeated units and return ``doc_id, text_hash`` plus ``finish``'s columns.

    ``units`` hashes a text's units, which ``split`` lists and ``join`` makes text again.
    ``gram`` is the length of the runs that anchors are chosen from,
    ``resolve`` finds the first document of each window, and ``finish`` turns a text's
    units and the mask of removed ones into a row of ``schema``.
    """
    chunks = chunked(docs, chunk_bytes)
    limit = CROWDED  # sent to the tasks with the functions below

    def anchors(part: pd.DataFrame, facts: pd.DataFrame) -> pd.DataFrame:
        part = part[~_are_copies(part, facts)]
        if not len(part):
            return pd.DataFrame({c: [] for c in ("anchor", "from_chunk", "docs")})
        number = np.unique(part["doc_id"], return_inverse=True)[1]
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for w in _runs(part["text"], units, gram):
            found.append(w.anchor)
            owner.append(number[w.doc])
        a, d = np.concatenate(found), np.concatenate(owner)
        order = np.lexsort((d, a))
        a, d = a[order], d[order]
        other = np.ones(len(a), bool)
        other[1:] = (a[1:] != a[:-1]) | (d[1:] != d[:-1])
        a, count = np.unique(a[other], return_counts=True)
        return pd.DataFrame({"anchor": a.view(np.int64), "from_chunk": part["chunk"].iloc[0], "docs": count})

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not got:
            return
        t = pa.Table.from_batches(got)
        a, inverse = np.unique(t["anchor"].to_numpy(), return_inverse=True)
        docs_with = np.bincount(inverse, weights=t["docs"].to_numpy(), minlength=len(a)).astype(np.int64)[inverse]
        keep = docs_with > 1
        yield from pa.table({
            "chunk": t["from_chunk"].to_numpy()[keep],
            "anchor": t["anchor"].to_numpy()[keep],
            "docs": docs_with[keep],
        }).to_batches()

    def excerpts(part: pd.DataFrame, facts: pd.DataFrame) -> pd.DataFrame:
        part = part[~_are_copies(part, facts)]
        known = _anchors_in(facts)
        ids, out = part["doc_id"].to_numpy(), []
        for w in _runs(part["text"], units, gram) if len(known) else ():
            e = _excerpts(w, known, limit)
            e["doc_id"] = ids[e["doc"].to_numpy(np.int64)]
            ranges = e.groupby("excerpt")["doc_id"].agg(["min", "max"])
            e = e.drop_duplicates("excerpt").merge(ranges, left_on="excerpt", right_index=True)
            content, texts = [], part["text"].to_numpy()
            for a, b in _groups(e["doc"].to_numpy()):
                own = split(texts[e["doc"].iat[a]])
                content += [join(own[s : s + c + WINDOW - 1]) for s, c in zip(e["start"][a:b], e["windows"][a:b], strict=True)]
            e["content"] = content
            out.append(e)
        columns = ["key", "excerpt", "from_chunk", "first_doc", "last_doc", "windows", "content"]
        if not out:
            return pd.DataFrame({c: [] for c in columns})
        e = pd.concat(out)
        e["from_chunk"] = part["chunk"].iloc[0]
        e = e.rename(columns={"min": "first_doc", "max": "last_doc"})
        if len(out) > 1:  # one row for each excerpt and chunk
            e["first_doc"] = e.groupby("excerpt")["first_doc"].transform("min")
            e["last_doc"] = e.groupby("excerpt")["last_doc"].transform("max")
            e = e.drop_duplicates("excerpt")
        return e[columns]

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not got:
            return
        t = pa.Table.from_batches(got)
        excerpt = t["excerpt"].to_numpy()
        distinct, place, inverse = np.unique(excerpt, return_index=True, return_inverse=True)
        order = np.argsort(t["key"].to_numpy()[place])
        distinct, place, inverse = distinct[order], place[order], np.argsort(order)[inverse]
        first = np.full(len(distinct), _NO_ID)
        last = np.full(len(distinct), np.iinfo(np.int64).min)
        np.minimum.at(first, inverse, t["first_doc"].to_numpy())
        np.maximum.at(last, inverse, t["last_doc"].to_numpy())
        windows = t["windows"].to_numpy()[place]
        firsts = [np.zeros(0, np.int64)]  # of each window of each distinct excerpt
        for a, b in _shards(t["key"].to_numpy()[place], windows):
            texts = t["content"].take(pa.array(place[a:b])).to_pylist()
            firsts.append(resolve(texts, windows[a:b], first[a:b], last[a:b]))
        firsts = np.concatenate(firsts)
        begin = np.cumsum(windows) - windows
        new = np.ones(len(firsts), bool)
        new[1:] = firsts[1:] != firsts[:-1]
        new[begin] = True
        at = np.flatnonzero(new)
        owner = np.repeat(np.arange(len(distinct)), windows)[at]
        end = np.append(at[1:], len(firsts))
        lo, hi = np.searchsorted(owner, inverse), np.searchsorted(owner, inverse, "right")
        row = np.repeat(np.arange(len(inverse)), hi - lo)
        run = np.arange(len(row)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[row]
        keep = firsts[at[run]] < t["last_doc"].to_numpy()[row]
        row, run = row[keep], run[keep]
        yield from pa.table({
            "chunk": t["from_chunk"].to_numpy()[row],
            "excerpt": excerpt[row],
            "begin": (at[run] - begin[owner[run]]).astype(np.int32),
            "end": (end[run] - begin[owner[run]]).astype(np.int32),
            "first_doc": firsts[at[run]],
        }).to_batches()

    def apply(part: pd.DataFrame, facts: pd.DataFrame) -> pd.DataFrame:
        if not len(part):
            return pd.DataFrame({c: [] for c in names})
        crowded = _anchors_in(facts)
        copies = _are_copies(part, facts)
        answer = facts[facts["begin"] >= 0].rename(columns={"id": "excerpt", "value": "first_doc"})
        ids = part["doc_id"].to_numpy()
        removed: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        answer = answer.sort_values("excerpt", ignore_index=True)
        have = answer["excerpt"].to_numpy()
        for w in _runs(part["text"], units, gram) if len(have) else ():
            e = _excerpts(w, crowded, limit, others=True)
            lo = np.searchsorted(have, e["excerpt"].to_numpy(np.int64))
            hi = np.searchsorted(have, e["excerpt"].to_numpy(np.int64), "right")
            row = np.repeat(np.arange(len(e)), hi - lo)
            which = np.arange(len(row)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[row]
            doc = e["doc"].to_numpy(np.int64)[row]
            keep = answer["first_doc"].to_numpy()[which] < ids[doc]
            doc, start, which = doc[keep], e["start"].to_numpy(np.int64)[row][keep], which[keep]
            begin = start + answer["begin"].to_numpy()[which]
            end = start + answer["end"].to_numpy()[which] + WINDOW - 1
            order = np.argsort(doc, kind="stable")
            doc, begin, end = doc[order], begin[order], end[order]
            for a, b in _groups(doc):
                removed.setdefault(int(doc[a]), []).append((begin[a:b], end[a:b]))
        rows = []
        for k, text in enumerate(part["text"]):
            own = split(text)
            change = np.zeros(len(own) + 1, np.int32)
            change[0] = copies[k] and len(own) >= WINDOW
            for begin, end in removed.get(k, ()):
                np.add.at(change, begin, 1)
                np.add.at(change, end, -1)
            rows.append((int(ids[k]), text_hash(text), *finish(own, np.cumsum(change[:-1]) > 0)))
        return pd.DataFrame(rows, columns=names)

    marked = f"doc_id long, text_hash long, {schema}"
    names = [c.split()[0] for c in marked.split(", ")]
    # What a chunk must know arrives as one table; ``begin`` tells copies, anchors and answers apart.
    copies = exact_copies(chunks).select(
        F.col("chunk").alias("chunk"), F.col("doc_id").alias("id"), F.lit(_COPY).alias("begin"), F.lit(0).alias("end"), F.col("text_hash").alias("value")
    )

    def with_facts(facts: DataFrame, run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        return chunks.groupBy("chunk").cogroup(facts.groupBy("chunk")).applyInPandas(run, schema)

    known = (
        with_facts(copies, anchors, "anchor long, from_chunk int, docs long")
        .repartition("anchor")
        .mapInArrow(recurring, "chunk int, anchor long, docs long")
        .select("chunk", F.col("anchor").alias("id"), F.lit(_ANCHOR).alias("begin"), F.lit(0).alias("end"), F.col("docs").alias("value"))
    )
    answered = (
        with_facts(
            copies.unionAll(known),
            excerpts,
            "key long, excerpt long, from_chunk int, first_doc long, last_doc long, windows int, content binary",
        )
        .repartition("key")
        .mapInArrow(answers, "chunk int, excerpt long, begin int, end int, first_doc long")
    )
    # An answer names its excerpt, so of the anchors only those that part windows are needed again.
    crowded = known.filter(F.col("value") > limit)
    out = with_facts(copies.unionAll(crowded).unionAll(answered), apply, marked)
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(int(_NO_ID))))


def _of_kind(facts: pd.DataFrame, kind: int) -> pd.DataFrame:
    return facts[facts["begin"] == kind]


def _anchors_in(facts: pd.DataFrame) -> pd.DataFrame:
    """``anchor, docs``: a chunk's recurring anchors, ascending as unsigned numbers."""
    known = _of_kind(facts, _ANCHOR).rename(columns={"id": "anchor", "value": "docs"})
    return known.iloc[np.argsort(known["anchor"].to_numpy(np.int64).view(np.uint64))]


def _shards(keys: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of excerpts of about ``_SLICE`` / 2 units that never part a key."""
    units, a = np.cumsum(windows + WINDOW - 1), 0
    while a < len(keys):
        b = int(np.searchsorted(units, (units[a - 1] if a else 0) + _SLICE // 2, "right"))
        b = int(np.searchsorted(keys, keys[min(max(b, a + 1), len(keys)) - 1], "right"))
        yield a, b
        a = b


def _groups(sorted_values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(begin, end) of each run of equal values."""
    if len(sorted_values):
        cut = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
        yield from zip([0, *cut], [*cut, len(sorted_values)], strict=True)
