"""Remove byte strings that an earlier document already holds, by deep-shallow suffix sorting.

Every suffix that may start a repeated 50-byte string is sorted on its first 50 bytes. The
sort is shallow first: multikey quicksort, eight bytes at a time, down to ``SHALLOW`` bytes.
What still ties there usually shares a long prefix, where comparing from the left again
would be wasted; such groups are ordered by blind tries, which keep only the positions at
which suffixes branch. Equal strings end side by side, and the smallest ``doc_id`` among
them owns the string.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from sparkrec.llm.repeats import WINDOW, byte_units, mark_repeats

SHALLOW = 16
_GRAM = 20


def _word(text: np.ndarray, starts: np.ndarray, at: int, depth: int) -> np.ndarray:
    """Eight bytes from ``at`` as a number that sorts like the bytes; bytes past ``depth`` count as 0."""
    eight = np.ndarray(len(text) - 7, ">u8", text.data, strides=(1,))
    word = eight[starts + at].astype(np.uint64)
    over = at + 8 - depth
    return word >> np.uint64(8 * over) << np.uint64(8 * over) if over > 0 else word


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Order ``starts`` by the ``depth`` bytes that follow each.

    Returns the order and, for each place in it, whether its string equals the one before.
    ``text`` needs eight spare bytes at its end.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)  # of each place in order: where its group begins
    tied = order.copy()  # places that are not settled yet
    for at in range(0, min(SHALLOW, depth), 8):
        if len(tied):
            word = _word(text, starts[order[tied]], at, depth)
            by = np.argsort(word) if at == 0 else np.lexsort((word, group[tied]))
            tied = _regroup(order, group, tied, by, [word])
    same = np.zeros(len(starts), bool)
    while len(tied):
        tied = _branch(text, starts, depth, order, group, tied, same)
    return order, same


def _regroup(order, group, tied, by, keys) -> np.ndarray:
    """Reorder the tied places, split their groups where a key changes, return what still ties."""
    order[tied] = order[tied][by]
    new = np.ones(len(tied), bool)
    new[1:] = group[tied[1:]] != group[tied[:-1]]
    for key in keys:
        key = key[by]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(tied)))
    group[tied] = np.repeat(tied[first], size)
    return tied[np.repeat(size > 1, size)]


def _branch(text, starts, depth, order, group, tied, same) -> np.ndarray:
    """One level of all blind tries: where and how each suffix leaves its group's first one."""
    mine, leader = starts[order[tied]], starts[order[group[tied]]]
    left = np.full(len(tied), depth)  # where it leaves its leader; depth: never
    byte = np.zeros(len(tied), np.int64)
    after = np.zeros(len(tied), np.int64)
    open_ = np.arange(len(tied))
    for at in range(SHALLOW, depth, 8):
        a, b = _word(text, mine[open_], at, depth), _word(text, leader[open_], at, depth)
        apart = a != b
        which, x = open_[apart], (a ^ b)[apart]
        place = 7 - sum((x >= np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        left[which] = at + place
        byte[which] = text[mine[which] + at + place]
        after[which] = np.where(a[apart] > b[apart], 1, -1)
        open_ = open_[~apart]
    # Before the leader, who leaves earliest is smallest; after it, who leaves latest.
    rank = after * (depth + 1 - left)
    by = np.lexsort((byte, rank, group[tied]))
    equal = (after == 0)[by]
    still = _regroup(order, group, tied, by, [rank, byte])
    done = tied[equal]
    same[done] = done != group[done]
    settled = np.zeros(len(order), bool)
    settled[done] = True
    return still[~settled[still]]


def first_documents(texts: list[bytes], windows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest ``doc_id`` that holds each 50-byte string of the excerpts."""
    text = np.frombuffer(b"".join(texts) + bytes(8 + WINDOW), np.uint8)
    sizes = windows + WINDOW - 1
    owner = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    order, same = sort_suffixes(text, (np.cumsum(sizes) - sizes)[owner] + within)
    out = np.empty(len(owner), np.int64)
    if len(owner):
        begin = np.flatnonzero(~same)
        smallest = np.minimum.reduceat(first[owner[order]], begin)
        out[order] = np.repeat(smallest, np.diff(np.append(begin, len(order))))
    return out


def _kept(text: bytes, removed: np.ndarray) -> tuple[int, int, int, bytes]:
    if not removed.any():
        return len(text), 0, 0, text
    edges = np.diff(np.concatenate(([0], removed.view(np.int8))))
    return len(text), int(removed.sum()), int((edges == 1).sum()), np.frombuffer(text, np.uint8)[~removed].tobytes()


def remove_repeated_bytes(docs: DataFrame, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Drop each byte covered by a 50-byte string that also starts in a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept``,
    the remaining UTF-8 bytes. Strings are judged on the input, not on what is left, and
    never cross documents. A null text counts as empty; texts under 50 bytes stay whole;
    rows with the same ``doc_id`` count as one document; a null ``doc_id`` comes last.
    """
    return mark_repeats(
        docs,
        byte_units,
        split=bytes,
        join=bytes,
        gram=_GRAM,
        resolve=first_documents,
        finish=_kept,
        schema="n_bytes long, n_removed long, n_spans long, kept binary",
        chunk_bytes=chunk_bytes,
    ).drop("text_hash")
