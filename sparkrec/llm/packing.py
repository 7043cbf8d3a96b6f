"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces, and Karmarkar-Karp multiway differencing spreads the pieces
over windows: it keeps partial partitions ordered by their imbalance and always merges the
two with the largest, the fullest windows of one onto the emptiest of the other, so the
windows end nearly equal. If one would overflow, the window count rises and the
differencing runs again. Each task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import functools
import heapq
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Windows that are balanced against each other, and pieces a full window has at least.
WINDOWS_AT_ONCE = 512
PIECES = 3
#: What the tokenizer's own split pattern comes to for lower-case ASCII and Latin-1 text.
_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\n\r\x0b\x0ca-z0-9ß-öø-ÿ]+")
_OTHER = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_WORD = re.compile("[^ \t\n\r\x0b\x0c]+")
#: Distinct words whose ids a process remembers, about 200 MB.
_REMEMBERED = 1_000_000


class _Remembered(dict):
    """Ids of words, made when first asked for."""

    def __init__(self, make: Callable[[str], list[int]]):
        self.make = make

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.make(word)).tobytes()
        return ids

    def recall(self) -> _Remembered:
        if len(self) > _REMEMBERED:
            self.clear()
        return self


class WordTokenizer:
    """Token ids of whole texts from a lower-casing byte-level tokenizer with word ends.

    No token of it spans white space, or letters and punctuation. So each distinct word is
    tokenised once and remembered, which is many times faster than tokenising running text.
    Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain = _Remembered(self._token)
        self.other = _Remembered(self._word)

    def encode(self, text: str) -> bytes:
        if "<|" in text or not text.isascii() and _OTHER.search(text):
            return b"".join(map(self.other.recall().__getitem__, _WORD.findall(text)))
        return b"".join(map(self.plain.recall().__getitem__, _TOKENS.findall(text.lower())))

    def _word(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _token(self, token: str) -> list[int]:
        symbols = token if token.isascii() and token.isprintable() else self.symbols.pre_tokenize_str(token)[0][0]
        return [t.id for t in self.model.tokenize(symbols)]


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer; tasks it runs one after another share what it remembers."""
    return WordTokenizer(path)


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each piece, by multiway differencing, so that the windows' sums are nearly equal."""
    if windows == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    # A partial partition holds its sums, largest first, and for each the pieces so far as a
    # chain: ``heads`` to ``tails``, linked by ``after``.
    after = np.full(len(sizes), -1)
    heap = []
    ranked = np.argsort(-sizes, kind="stable")
    for start in range(0, len(sizes), windows):  # a first partition is a run of like-sized pieces
        own = ranked[start : start + windows]
        sums, chain = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[: len(own)], chain[: len(own)] = sizes[own], own
        heap.append((-int(sums[0] - sums[-1]), start, sums, chain, chain.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, name, sums, heads, tails = heapq.heappop(heap)
        _, _, other, more, ends = heapq.heappop(heap)
        other, more, ends = other[::-1], more[::-1], ends[::-1]  # smallest onto the largest
        sums = sums + other
        both = (heads >= 0) & (more >= 0)
        after[tails[both]] = more[both]
        heads, tails = np.where(heads >= 0, heads, more), np.where(more >= 0, ends, tails)
        by = np.argsort(-sums, kind="stable")
        sums, heads, tails = sums[by], heads[by], tails[by]
        heapq.heappush(heap, (-int(sums[0] - sums[-1]), name, sums, heads, tails))
    out = np.empty(len(sizes), np.int64)
    at, window = heap[0][3], np.arange(windows)
    while len(at):
        window, at = window[at >= 0], at[at >= 0]
        out[at] = window
        at = after[at]
    return out


def pack(lengths: np.ndarray, capacity: int) -> pd.DataFrame:
    """Cut and place documents of these token counts: document, start, length, window, offset."""
    whole = lengths // capacity
    rest = lengths - whole * capacity
    most = max(1, capacity // PIECES)
    parts = -(-rest // most)
    doc = np.repeat(np.arange(len(lengths)), whole + parts)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(whole + parts) - whole - parts, whole + parts)
    full = k < whole[doc]
    j, n = k - whole[doc], np.maximum(parts[doc], 1)
    # The rest of a document is cut into pieces that differ by one token at most.
    start = np.where(full, k * capacity, whole[doc] * capacity + j * rest[doc] // n)
    length = np.where(full, capacity, (j + 1) * rest[doc] // n - j * rest[doc] // n)
    window = np.cumsum(full) - 1
    loose = np.flatnonzero(~full)
    if len(loose):
        windows = -(-int(length[loose].sum()) // capacity)
        while True:
            placed = balance(length[loose], windows)
            if np.bincount(placed, weights=length[loose]).max() <= capacity:
                break
            windows += 1 + windows // 256
        window[loose] = full.sum() + placed
    order = np.lexsort((start, doc, window))
    out = pd.DataFrame({"doc": doc, "start": start, "length": length, "window": window}).iloc[order]
    total = out["length"].cumsum() - out["length"]
    out["offset"] = total - total.groupby(out["window"]).transform("min")
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Token pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    path of a tokenizer file whose words never span white space. Each document's ids end
    with ``end_id``. Returns one row per piece: ``doc_id, start`` (the document's ids before
    it), ``length, doc_tokens, sequence_id, offset`` (in the sequence, without gaps) and
    ``ids``, little-endian unsigned 32-bit numbers. A null text counts as empty and gives
    only ``end_id``; a null ``doc_id`` stays null; repeated rows are packed each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, ids, size = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence
            p = pack(np.array([len(x) // 4 for x in ids]), capacity)
            out = pd.DataFrame({
                "doc_id": pd.array([doc_ids[d] for d in p["doc"]], "Int64"),
                "start": p["start"],
                "length": p["length"],
                "doc_tokens": [len(ids[d]) // 4 for d in p["doc"]],
                "sequence_id": p["window"] + sequence,
                "offset": p["offset"],
                "ids": [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(p["doc"], p["start"], p["length"], strict=True)],
            })
            sequence += int(p["window"].max()) + 1
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                doc_ids.append(doc_id)
                ids.append(words.encode(text or "") + end)
                size += len(ids[-1]) // 4
                if size >= WINDOWS_AT_ONCE * capacity:
                    yield packed()
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
