"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into fewer segments than they may differ in bits, plus none: with two
segments and two differing bits, one segment always differs by one bit at most. Each segment
is indexed once per position with that position wildcarded, so near fingerprints meet by an
equality join on such a variant; their full distance is then verified. Fingerprints that
meet are linked as a spanning forest, never as all pairs, and the links are followed to
whole components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.components import connected_components

_SEGMENT = 32
#: Fingerprints under one key that are compared directly; more are grouped by masked bits.
_DIRECT = 1_024


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if most shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.append(0, ends[:-1] + 1)[: len(words) - size + 1].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(begins, ends[size - 1 :].tolist(), strict=True)]
    count = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[a : a + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, text_hash, bits``: the fingerprint of each row's whole text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle, seed) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "bits": np.array(bits, np.uint64).view(np.int64),
            })

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_hash long, bits long"
    )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under 64 keys: a segment with one of its bits wildcarded."""
    at = np.arange(64, dtype=np.uint64)
    segment = at // np.uint64(_SEGMENT)
    shift, low = segment * np.uint64(_SEGMENT), np.uint64((1 << _SEGMENT) - 1)
    blank = ~(np.uint64(1) << (at - shift))
    for batch in batches:
        for a in range(0, batch.num_rows, 1 << 14):
            part = batch.slice(a, 1 << 14)
            bits = part["bits"].to_numpy().view(np.uint64)
            key = ((bits[:, None] >> shift) & low & blank) | (at << np.uint64(_SEGMENT))
            yield pa.record_batch({
                "key": key.ravel().view(np.int64),
                "bits": np.repeat(bits, 64).view(np.int64),
                "doc": np.repeat(part["doc"].to_numpy(), 64),
            })


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member reachable from each of ``n`` items over the links ``a - b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _near(bits: np.ndarray, distance: int) -> np.ndarray:
    """Root of each fingerprint among those of one key, linking those at most ``distance`` bits apart."""
    if len(bits) <= _DIRECT:
        a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= distance)
        return _roots(len(bits), a, b)
    # Fingerprints that differ only in masked positions are near each other: link each to the
    # first with the same rest, for every choice of positions. Linear in the key's size.
    free = np.flatnonzero(np.array([((bits >> np.uint64(p)) & np.uint64(1)).any() for p in range(64)]))
    links = []
    for i, p in enumerate(free):
        for q in free[i + 1 :] if distance == 2 else (p,):
            rest = bits & ~(np.uint64(1 << int(p)) | np.uint64(1 << int(q)))
            _, first, inverse = np.unique(rest, return_index=True, return_inverse=True)
            to = first[inverse]
            at = np.flatnonzero(to != np.arange(len(bits)))
            links.append(np.stack((to[at], at)))
    both = np.unique(np.concatenate(links, axis=1), axis=1) if links else np.zeros((2, 0), np.int64)
    return _roots(len(bits), both[0], both[1])


def near_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """``a, b``: links that join all fingerprints at most ``distance`` (1 or 2) bits apart.

    ``distinct`` has one row per fingerprint: ``doc`` (a number that stands for it) and ``bits``.
    """
    if distance not in (1, 2):
        raise ValueError("two segments with one wildcard find distances of 1 and 2 bits")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not got:
            return
        t = pa.Table.from_batches(got)
        key = t["key"].to_numpy()
        order = np.argsort(key)
        key = key[order]
        bits, doc = t["bits"].to_numpy()[order].view(np.uint64), t["doc"].to_numpy()[order]
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(begin, len(key)))
        two = begin[size == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= distance]
        a, b = [doc[two]], [doc[two + 1]]
        for s, n in zip(begin[size > 2], size[size > 2], strict=True):
            root = _near(bits[s : s + n], distance)
            at = np.flatnonzero(root != np.arange(n))
            a.append(doc[s + root[at]])
            b.append(doc[s + at])
        links = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()
        yield from pa.Table.from_pandas(links, preserve_index=False).to_batches()

    met = distinct.mapInArrow(_variants, "key long, bits long, doc long").repartition("key")
    return met.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id, bits`` (the fingerprint as a signed number) and ``component_id``,
    the smallest ``doc_id`` reachable over fingerprints at most ``distance`` bits apart.
    Texts without words (null, empty, blank) have fingerprint 0 and link like any other. A
    null ``doc_id`` keeps its row and joins a component, but never names one unless alone.
    """
    return _near_duplicates(docs, shingle, distance, seed).drop("text_hash")


def _near_duplicates(docs: DataFrame, shingle: int, distance: int, seed: int = 42) -> DataFrame:
    """The same with ``text_hash``, which tells rows with one ``doc_id`` apart."""
    # Written once: the join below then reads plain rows, whose hot keys Spark can split.
    prints = fingerprints(docs, shingle, seed).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("doc")).checkpoint()
    # Fingerprints stand for themselves: texts that share a doc_id are not near each other for that.
    named = distinct.filter("doc is not null").select(F.col("bits").alias("doc"), "bits")
    reached = connected_components(near_links(named, distance))
    grouped = (
        distinct.join(reached, distinct["bits"] == reached["node"], "left")
        .select(F.col("bits").alias("_bits"), "doc", F.coalesce("component", "bits").alias("component"))
        .checkpoint()
    )
    smallest = grouped.groupBy("component").agg(F.min("doc").alias("component_id")).checkpoint()
    owner = grouped.join(smallest, "component").select("_bits", "component_id").checkpoint()
    return prints.join(owner, prints["bits"] == owner["_bits"]).select("doc_id", "text_hash", "bits", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component of near-duplicates: the smallest ``doc_id``.

    Documents without any word share fingerprint 0, so one of them stays. Rows with one
    ``doc_id`` are judged each by its own text; near-duplicates among them stay together, and
    rows without a ``doc_id`` always stay.
    """
    copies = (
        _near_duplicates(docs, shingle, distance)
        .filter("doc_id <> component_id")
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .distinct()
    )
    same = (docs["doc_id"] == copies["_id"]) & (F.xxhash64(docs["text"]) == copies["_hash"])
    return docs.join(copies, same, "left_anti").select(docs.columns)
