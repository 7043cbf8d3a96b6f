"""Find documents that hold benchmark items, word for word or paraphrased.

Documents are cut into overlapping passages, described by the TF-IDF weights of the words
that set benchmark items apart. A distributed randomised SVD of all of them gives a latent
space in which words that occur together lie close, so a passage is near an item even if it
shares only part of its words. That space has no room for every item where a corpus repeats
much other text, so two more ways lead to an item: its words as they are, by an index from
each word to the items that have it, and its whole word sequence, wherever it stands unchanged.
Near pairs are then checked on the real text: by their longest common subsequence of words and
by whether the item's answer is there too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE, STEP = 64, 32
#: Share of an item's words that must follow in order; the lower one if its answer is found.
SAME, SAME_WITH_ANSWER = 0.8, 0.6
#: Cosine from which a passage is checked against an item, in the latent space or by plain words.
NEAR = 0.45
#: Distinguishing words that a passage and an item need.
_LEAST_TERMS = 3
#: Items searched for in one pass over the documents.
_BLOCK_ITEMS = 2_000
#: Passages projected at a time: few enough for their rows to stay in a core's cache.
_AT_A_TIME = 256
#: Latent dimensions at most.
_RANK = 512
#: Characters of items searched for in one pass, on average; bounds the words of a block.
_BLOCK_CHARS = 2 << 20
_WORD = re.compile(r"[^\W_]+")
#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e01-\u0edf\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD_OR_LETTER = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; in scripts without spaces each letter counts as one."""
    text = (text or "").lower()
    try:
        text.encode("latin-1")  # settles most texts fast
    except UnicodeEncodeError:
        if _HAS_UNSPACED.search(text):
            return _WORD_OR_LETTER.findall(text)
    return _WORD.findall(text)


def common_length(item: list[str], text: list[str]) -> int:
    """Length of the longest common subsequence of two word lists, one big integer per word."""
    at: dict[str, int] = {}
    for k, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        if match := at.get(word):
            hit = row & match
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, as many as its ``size``, in one row."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


class _Index:
    """From each number below ``n`` to the places that have it."""

    def __init__(self, numbers: np.ndarray, places: np.ndarray, n: int):
        order = np.argsort(numbers, kind="stable")
        self._places = places[order]
        # One more, without places: -1 stands for words that nobody has.
        self._size = np.bincount(numbers, minlength=n + 1)
        self._begin = np.cumsum(self._size) - self._size

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many places have each of the numbers, and all these places in a row."""
        size = self._size[numbers]
        return size, self._places[_ranges(self._begin[numbers], size)]


class _Sequences:
    """Finds sequences of word numbers where they stand whole in a text."""

    def __init__(self, sequences: list[list[int]], n: int):
        spread = Counter(w for s in sequences for w in set(s))
        some = [k for k, s in enumerate(sequences) if s]
        # A sequence is looked for around that word of it which the fewest others have.
        offsets = [min(range(len(s)), key=lambda k: spread[s[k]]) if s else 0 for s in sequences]
        self._anchors = _Index(np.array([sequences[k][offsets[k]] for k in some], np.int64), np.array(some, np.int64), n)
        self._offset = np.array(offsets, np.int64)
        self._size = np.array([len(s) for s in sequences], np.int64)
        self._begin = np.cumsum(self._size) - self._size
        self._words = np.array([w for s in sequences for w in s], np.int64)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the text a sequence begins, and which."""
        size, which = self._anchors.look_up(text)
        start = np.repeat(np.arange(len(text)), size) - self._offset[which]
        left = (start >= 0) & (start + self._size[which] <= len(text))
        start, which = start[left], which[left]
        starts, found, k = [start[:0]], [which[:0]], 0
        while len(which):
            same = text[start + k] == self._words[self._begin[which] + k]
            k += 1
            whole = same & (self._size[which] == k)
            starts.append(start[whole])
            found.append(which[whole])
            start, which = start[same & ~whole], which[same & ~whole]
        return np.concatenate(starts), np.concatenate(found)


class _Items:
    """Benchmark items, their distinguishing words and their answers."""

    def __init__(self, rows: pd.DataFrame, common: set[str] = frozenset()):
        self.ids = rows["item_id"].tolist()
        self.words = [words_of(t) for t in rows["text"]]
        self.answers = [words_of(t.strip().rpartition("\n")[2]) if t and "\n" in t.strip() else [] for t in rows["text"]]
        own = [sorted(set(ws) - common) for ws in self.words]
        own = [ws if len(ws) >= _LEAST_TERMS else sorted(set(all_words)) for ws, all_words in zip(own, self.words, strict=True)]
        self.terms = {w: k for k, w in enumerate(sorted({w for ws in own for w in ws}))}
        self.own = [[self.terms[w] for w in ws] for ws in own]
        self.known = [k for k, ws in enumerate(self.own) if len(ws) >= _LEAST_TERMS]
        # Words that are no terms are numbered after them.
        others = sorted({w for ws in self.words for w in ws} - self.terms.keys())
        self.numbers = self.terms | {w: k for k, w in enumerate(others, len(self.terms))}

    def sequences(self) -> _Sequences:
        return _Sequences([[self.numbers[w] for w in ws] for ws in self.words], len(self.numbers))


def _passages(docs: DataFrame, items: _Items) -> DataFrame:
    """``doc_id, passage, terms, item``: which of the terms each passage holds, where it holds enough.

    Rows with an ``item`` have no terms: they tell that the item begins in the passage, word for word.
    """
    terms, numbers = items.terms, items.numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, n = items.sequences(), max(1, len(terms))
        for batch in batches:
            if not len(batch):
                continue
            # All texts in one row of word numbers, each followed by a gap.
            texts = [np.fromiter(map(numbers.get, words_of(t), repeat(-1)), np.int64) for t in batch["text"].to_pylist()]
            size = np.array([len(t) + 1 for t in texts])
            flat = np.concatenate([x for t in texts for x in (t, gap)])
            row = np.repeat(np.arange(len(texts)), size)
            step = (np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)) // STEP
            steps = int(step.max()) + 1
            cell = row * steps + step

            start, item = sequences.find(flat)
            found = np.unique([cell[start], item], axis=1)
            yield passages_of(batch, found[0], steps, pa.nulls(found.shape[1], pa.list_(pa.int32())), pa.array(found[1].astype(np.int32)))

            at = np.flatnonzero((flat >= 0) & (flat < len(terms)))
            earlier = at[step[at] > 0]
            # A place lies in the passage that begins at its step and in the one before.
            key = np.sort(np.concatenate((cell[at] * n + flat[at], (cell[earlier] - 1) * n + flat[earlier])))
            passage, held = np.divmod(key[np.diff(key, prepend=-1) > 0], n)
            begin = np.flatnonzero(np.diff(passage, prepend=-1))
            size = np.diff(np.append(begin, len(passage)))
            enough = size >= _LEAST_TERMS
            held = held[np.repeat(enough, size)]
            offsets = np.concatenate(([0], np.cumsum(size[enough]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(held.astype(np.int32)))
            yield passages_of(batch, passage[begin[enough]], steps, lists, pa.nulls(len(lists), pa.int32()))

    def passages_of(batch: pa.RecordBatch, cell: np.ndarray, steps: int, lists: pa.Array, item: pa.Array) -> pa.RecordBatch:
        row, passage = np.divmod(cell, steps)
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), pa.array(passage.astype(np.int32)), lists, item], names)

    gap = np.full(1, -1)
    names = ["doc_id", "passage", "terms", "item"]
    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null").mapInArrow(
        run, "doc_id long, passage int, terms array<int>, item int"
    )


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A batch's passages, few at a time: number of the first, all their terms, and how many each has."""
    for a in range(0, len(batch), _AT_A_TIME):
        lists = batch["terms"].slice(a, _AT_A_TIME)
        yield a, lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def _project(terms: np.ndarray, sizes: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Sum of the weighted rows of each passage's terms."""
    return np.add.reduceat(weighted[terms], np.cumsum(sizes) - sizes)


def _common_words(items: DataFrame, total: int) -> set[str]:
    """Words that a twentieth of all items have, and more than five: they tell none apart.

    There are at most twenty times as many as an item has words on average.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"word": [w for t in batch["text"] for w in set(words_of(t))]}, dtype=object)

    counts = items.select("text").mapInPandas(run, "word string").groupBy("word").count()
    return {r.word for r in counts.filter(F.col("count") > max(5, total // 20)).collect()}


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int, seed: int = 7) -> np.ndarray:
    """Right singular vectors of the weighted passage-term matrix, by a randomised SVD.

    Each task multiplies its own passages with a random matrix and back, which gives one
    table of terms by ``rank`` numbers whatever the number of passages; Spark adds them up.
    """
    if not len(weights):
        return np.zeros((0, 1), np.float32)
    rank = min(rank, len(weights))
    random = np.random.default_rng(seed).standard_normal((len(weights), rank)).astype(np.float32)
    slices = np.array_split(np.arange(len(weights)), min(len(weights), 32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), rank), np.float32)
        weighted = random * weights[:, None]
        for batch in batches:
            parts = list(_parts(batch))
            if not parts:
                continue
            seen = np.concatenate([_project(terms, sizes, weighted) for _, terms, sizes in parts])
            terms, sizes = (np.concatenate([part[k] for part in parts]) for k in (1, 2))
            # Sorted by term, each term's passages are added up in one run.
            order = np.argsort(terms, kind="stable")
            terms, rows = terms[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            for a in range(0, len(terms), 16 * _AT_A_TIME):
                own = terms[a : a + 16 * _AT_A_TIME]
                begin = np.flatnonzero(np.diff(own, prepend=-1))
                total[own[begin]] += np.add.reduceat(seen[rows[a : a + len(own)]], begin)
        total *= weights[:, None]
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(len(slices)), pa.int32()), "sums": [total[s].tobytes() for s in slices]}
        )

    def add(part: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(b, np.float32).astype(np.float64) for b in part["sums"])
        return pd.DataFrame({"part": part["part"].iloc[:1], "sums": [sums.tobytes()]})

    parts = passages.select("terms").mapInArrow(run, "part int, sums binary").groupBy("part").applyInPandas(add, "part int, sums binary")
    got = {r.part: np.frombuffer(r.sums).reshape(-1, rank) for r in parts.collect()}
    if not got:
        return np.zeros((len(weights), 1), np.float32)
    left, strength, _ = np.linalg.svd(np.concatenate([got[k] for k in range(len(slices))]), full_matrices=False)
    return left[:, strength > strength[0] * 1e-7].astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, overlap, answer_found``: documents that hold a benchmark item.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``; other columns
    are ignored. ``overlap`` is the share of the item's words that the document has in the
    same order at one place. The last line of an item of several lines is its answer. Rows
    without an id, a text or any word match nothing. Items of fewer than three different words
    are found only where their words stand unchanged.
    Items are searched for in blocks of bounded size, each against all documents.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    total, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    common = _common_words(items, total)
    blocks = max(1, -(-total // _BLOCK_ITEMS), -(-chars // _BLOCK_CHARS))
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        leaks = _find_block(docs, _Items(part, common), min(_RANK, total + 32))
        found = leaks if found is None else found.unionAll(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("answer_found").alias("answer_found"))


def _find_block(docs: DataFrame, items: _Items, rank: int) -> DataFrame:
    seen = _passages(docs, items).checkpoint()
    passages = seen.filter("item is null").select("doc_id", "passage", "terms")
    counts = passages.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    often = np.zeros(len(items.terms))
    often[counts["term"]] = counts["count"]
    # Inverse document frequency over the root of the frequency: each word weighs the same in
    # the whole matrix, so what stands out is words that keep company, not frequent words.
    rarity = np.log1p((often.sum() + 1) / (often + 1))
    weights = (rarity / np.sqrt(np.maximum(often, 1))).astype(np.float32)
    space = latent_space(passages, weights, rank)
    described = (space * rarity[:, None]).astype(np.float32)
    known = items.known
    wanted = _unit(np.array([described[items.own[k]].sum(0) for k in known], np.float32).reshape(len(known), space.shape[1]))
    weight = rarity**2
    holders = _Index(
        np.array([t for k in known for t in items.own[k]], np.int64), np.repeat(np.arange(len(known)), [len(items.own[k]) for k in known]), len(weight)
    )
    length = np.sqrt([weight[items.own[k]].sum() for k in known])

    # A text that has enough of an item in order has at least so many of its terms in some passage,
    # even if it spreads them over all the text that is checked.
    missing = np.array([len(items.own[k]) - (1 - SAME_WITH_ANSWER) * len(items.words[k]) for k in known])
    fewest = np.ceil(missing / 2 * np.minimum(1, STEP / np.array([len(items.words[k]) for k in known])))

    def candidates(terms: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which passages to check against which items: those near in the latent space or by plain words.

        By plain words, other words of a passage count against an item only as far as it has words
        itself: a short item is as near in the midst of other text as alone. Few passages share
        enough terms with an item to be checked at all, so that is settled first.
        """
        passage = np.repeat(np.arange(len(sizes)), sizes)
        size, holder = holders.look_up(terms)
        cell = np.repeat(passage * len(known), size) + holder
        cells = len(sizes) * len(known)
        row, item = np.nonzero(np.bincount(cell, minlength=cells).reshape(len(sizes), -1) >= fewest)
        if not len(row):
            return row, item
        shared = np.bincount(cell, np.repeat(weight[terms], size), cells)[row * len(known) + item]
        own = np.sqrt(np.add.reduceat(weight[terms], np.cumsum(sizes) - sizes))[row]
        by_words = shared >= NEAR * length[item] * np.minimum(own, length[item])
        some, place = np.unique(row, return_inverse=True)
        projected = _unit(_project(terms[np.isin(passage, some)], sizes[some], described))
        near = np.einsum("ij,ij->i", projected[place], wanted[item]) >= NEAR
        return row[near | by_words], item[near | by_words]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [np.zeros(0, int)], [np.zeros(0, int)]
            for a, terms, sizes in _parts(batch) if known else ():
                row, item = candidates(terms, sizes)
                rows.append(row + a)
                found.append(item)
            row = pa.array(np.concatenate(rows))
            item = pa.array(np.array(known, np.int32)[np.concatenate(found)], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), batch["passage"].take(row), item], ["doc", "passage", "item"])

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                words = words_of(text)
                for place in places:
                    item = items.words[place["item"]]
                    begin = place["passage"] * STEP
                    region = words[max(0, begin - len(item)) : begin + PASSAGE + len(item)]
                    held = set(region)
                    if sum(w in held for w in item) < SAME_WITH_ANSWER * len(item):
                        continue  # too few words, in whatever order
                    overlap = common_length(item, region) / len(item)
                    answer = items.answers[place["item"]]
                    has_answer = bool(answer) and f" {' '.join(answer)} " in f" {' '.join(region)} "
                    if overlap >= SAME or overlap >= SAME_WITH_ANSWER and has_answer:
                        rows.append((doc_id, items.ids[place["item"]], overlap, has_answer))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "overlap", "answer_found"])

    # A document's passages near some item: bounded by its own length, not by the corpus.
    places = (
        passages.mapInArrow(near, "doc long, passage int, item int")
        .unionAll(seen.filter("item is not null").select("doc_id", "passage", "item"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("passage", "item")).alias("places"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(places, F.col("doc_id") == F.col("doc"))
        .select("doc_id", "text", "places")
        .mapInPandas(check, "doc_id long, item_id long, overlap double, answer_found boolean")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their ``doc_id``."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == F.col("_leak"), "left_anti")
