"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers cut a text into tokens whose bytes add up to it. Two tokens are linked where
their bytes overlap, and where both tokenizers end a token at the same byte, the text is cut
into groups. All texts of a block are merged in lockstep: one NumPy vector holds, for each
text, how far both token lists have been read. Every step emits the links and cuts of all
texts at once and moves the pointers on; finished texts drop out of the vector. Long texts
are merged in several stretches side by side, so that no text keeps the others waiting.

Links are counted for each block first. A pair of tokens is thus shuffled once for each block
that has it, however common it is.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text merged together, unless one text is longer.
BLOCK_CHARS = 2 << 20
#: Tokens of the first tokenizer in one stretch.
_STRETCH = 1_024
#: How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDEST = 7  # characters of a token id and the sign after it


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model with byte fallback (B).

    A's vocabulary is read from its file and run by tiktoken, which gives the same ids several times
    as fast, as long as tokens are numbered in the order in which they are merged.
    """

    def __init__(self, byte_level: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        vocabulary, merges = _read_byte_level(byte_level)
        # Byte-level tokens write each byte as a letter: printable ones as themselves, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
        order = [vocabulary[a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError(f"{byte_level} doesn't number its tokens in the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.size_a = np.array([len(t) for t in self.bytes_a])
        self.size_b = np.array([len(t) for t in self.bytes_b])
        # Every id as text with each sign that may follow it: "," or "|" in A, "," or ";" in B.
        spelled = [f"{i}{sign}" for size, signs in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for sign in signs for i in range(size)]
        self.spelled = np.zeros((len(spelled), _WIDEST), np.uint8)
        self.spelled_size = np.array([len(s) for s in spelled])
        flat = np.frombuffer("".join(spelled).encode(), np.uint8)
        self.spelled[np.arange(_WIDEST) < self.spelled_size[:, None]] = flat

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a text with a space before it; none where bytes are not kept."""
        data = f" {text}".encode()
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        if any(b"".join(map(known.__getitem__, ids)) != data for known, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            a, b = [], []
        return np.array(a, np.int64), np.array(b, np.int64)


def _read_byte_level(path: str) -> tuple[dict[str, int], list[list[str]]]:
    """Vocabulary without special tokens, and merges in order, of a byte-level BPE tokenizer's file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    return {t: i for t, i in content["model"]["vocab"].items() if t not in special}, merges


@functools.lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The process's tokenizers, loaded once."""
    return TokenizerPair(byte_level, pieces)


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two token lists over the same bytes, and the tokens of A that end in a cut.

    ``ends_a`` and ``ends_b`` say where each token ends, texts one after another, and ``begins``
    which tokens of A begin a text. Returns the linked tokens of A and of B, in no order.
    """
    stretch = np.arange(len(ends_a)) - np.repeat(begins, np.diff(np.append(begins, len(ends_a))))
    a = np.flatnonzero(stretch % _STRETCH == 0)
    stop = np.append(a[1:], len(ends_a))
    # A stretch begins with the token of B that covers its first byte.
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), "right")
    links_a, links_b, cuts = [a[:0]], [b[:0]], [a[:0]]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cuts.append(a[end_a == end_b])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        open_ = a < stop
        if not open_.all():
            a, b, stop = a[open_], b[open_], stop[open_]
    return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)


def _spell_groups(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;``: the bytes, and where each token's text ends, in this order.

    ``last_a`` and ``last_b`` mark the last token of each group.
    """
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    n = int(last_a.sum())
    through_a = np.cumsum(np.bincount(group_a, minlength=n))  # tokens of A up to each group's end
    before_b = np.cumsum(np.bincount(group_b, minlength=n)) - np.bincount(group_b, minlength=n)
    entry = np.empty(len(a) + len(b), np.int64)
    entry[np.arange(len(a)) + before_b[group_a]] = a + last_a * len(pair.bytes_a)
    entry[np.arange(len(b)) + through_a[group_b]] = b + 2 * len(pair.bytes_a) + last_b * len(pair.bytes_b)
    size = pair.spelled_size[entry]
    return pair.spelled[entry][np.arange(_WIDEST) < size[:, None]], np.cumsum(size)


def _unpack(data: bytes, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _align_block(pair: TokenizerPair, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Figures of each text, all pairs of ids linked in the block, ascending, and how often."""
    ids_a, ids_b = zip(*map(pair.encode, texts), strict=True)
    pack = zstandard.ZstdCompressor(1).compress
    n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
    a, b = (np.concatenate([np.zeros(0, np.int64), *ids]) for ids in (ids_a, ids_b))
    ends_a, ends_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
    begins = (np.cumsum(n_a) - n_a)[n_a > 0]
    link_a, link_b, cuts = merge_in_lockstep(ends_a, ends_b, begins)
    text_of = np.repeat(np.arange(len(texts)), n_a)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[cuts] = True
    last_b[np.searchsorted(ends_b, ends_a[cuts])] = True
    spelled, spelled_ends = _spell_groups(pair, a, b, last_a, last_b)
    spelled, ends = spelled.tobytes(), np.append(0, spelled_ends)[np.append(0, np.cumsum(n_a + n_b))]
    digests = [hashlib.sha256(spelled[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    pairs, place = np.unique(a[link_a] * len(pair.bytes_b) + b[link_b], return_inverse=True)
    own, times = np.unique(text_of[link_a] * max(1, len(pairs)) + place, return_counts=True)
    cut = np.searchsorted(own, np.arange(1, len(texts)) * max(1, len(pairs)))
    places = np.split((own % max(1, len(pairs))).astype(np.uint32), cut)
    figures = pd.DataFrame({
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(text_of[cuts], minlength=len(texts)),
        "n_links": np.bincount(text_of[link_a], minlength=len(texts)),
        "groups_sha256": digests,
        # Steps between places are small numbers, which pack well.
        "places": [pack(np.diff(p, prepend=np.uint32(0)).tobytes()) for p in places],
        "times": [pack(t.tobytes()) for t in np.split(times.astype(np.uint32), cut)],
    })
    return figures, pairs, np.bincount(place, minlength=len(pairs))


_FIGURES = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Link the tokens that a byte-level tokenizer (A) and a SentencePiece model (B) make of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``byte_level`` and ``pieces``
    are the files of the tokenizers, which every executor can read. One space comes before each
    text, as B wants it. Special tokens in texts are plain text. One row per input row:

    - ``n_a, n_b``: tokens; ``n_groups``: groups between common token ends; ``n_links``: linked tokens;
    - ``n_best``: links whose pair of ids is the commonest of all documents for its id in B, ties included;
    - ``count_sum``: over all links, how often all documents link their pair of ids;
    - ``groups_sha256``: digest of all groups, written ``a1,a2|b1;a3|b2,b3``.

    A null or empty text has no tokens, nor has one whose bytes a tokenizer doesn't keep: all figures
    are 0 then and the digest is empty. Repeated rows and ids count each time.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_CHARS, "right")))
                figures, pairs, times = _align_block(pair, texts[at:to])
                # The block's name: a random one would not survive a lost executor.
                block = hashlib.sha256(repr(batch["doc_id"][at:to].to_pylist()).encode() + "".join(figures["groups_sha256"]).encode()).hexdigest()[:32]
                rows = pa.RecordBatch.from_pandas(figures, preserve_index=False)
                columns = [pa.array([block] * len(rows)), batch["doc_id"].slice(at, to - at), *rows.columns]
                yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types, strict=True)], names)
                packed = [[zstandard.compress(x.tobytes(), 1)] for x in (np.diff(pairs, prepend=0), times.astype(np.uint32))]
                of_block = [[block], [None], *[[None]] * 5, *packed]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(of_block, types, strict=True)], names)
                at = to

    types = [pa.string(), *[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()]
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times"]
    aligned = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(align, f"block string, {_FIGURES}, groups_sha256 string, places binary, times binary")
        .checkpoint()
    )

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, places, times in zip(*(batch[c].to_pylist() for c in ("block", "places", "times")), strict=True):
                pairs = np.cumsum(_unpack(places, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(pairs)), pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(pairs), pa.array(_unpack(times).astype(np.int64))],
                    ["block", "place", "pair", "times"],
                )

    size_b = _piece_count(pieces)
    of_blocks = aligned.filter("n_a is null").select("block", "places", "times").mapInArrow(
        list_pairs, "block string, place int, pair long, times long"
    )
    totals = of_blocks.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair") % size_b).checkpoint()
    # As many rows as B has tokens.
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = of_blocks.select("block", "place", "pair").join(judged, "pair").select("block", "place", "total", "best")

    def finish(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        total, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        total[pairs["place"]], best[pairs["place"]] = pairs["total"], pairs["best"]
        sums, n_best = [], []
        for places, times in zip(texts["places"], texts["times"], strict=True):
            place, often = np.cumsum(_unpack(places)), _unpack(times).astype(np.int64)
            sums.append(int(total[place] @ often))
            n_best.append(int(best[place] @ often))
        return texts.assign(n_best=n_best, count_sum=sums)[out]

    schema = f"{_FIGURES}, n_best long, count_sum long, groups_sha256 string"
    out = [c.split()[0] for c in schema.split(", ")]
    return aligned.filter("n_a is not null").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(finish, schema)


def _piece_count(pieces: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces).get_piece_size()
