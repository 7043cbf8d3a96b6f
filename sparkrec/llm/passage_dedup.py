"""Remove passages of 50 or more words that an earlier document already holds.

Recurring passages are confirmed first: among the excerpts around shared word runs, those
stretches of 50 words that two documents really have. Each shard of excerpts compiles its
passages into an Aho-Corasick automaton over words rather than letters. The documents'
excerpts then stream through it, and it reports every place where a passage occurs,
together with the first document that has it.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.repeats import WINDOW, mark_repeats, word_units

_GRAM = 8
_NOBODY = np.iinfo(np.int64).max
#: Code points that stand for words: those below the first are left free, surrogates skipped.
_LOWEST, _SURROGATES, _AFTER = 0x100, 0xD800, 0xE000


def _as_letters(texts: list[bytes]) -> list[str]:
    """Each word as one letter, the same for equal words, so an automaton steps word by word."""
    letters: dict[bytes, str] = {}

    def letter(word: bytes) -> str:
        n = len(letters) + _LOWEST
        letters[word] = chr(n if n < _SURROGATES else n + _AFTER - _SURROGATES)
        return letters[word]

    return ["".join([letters.get(w) or letter(w) for w in t.split()]) for t in texts]


def first_documents(texts: list[bytes], windows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest ``doc_id`` that holds each 50-word stretch of the excerpts; no document if only one has it."""
    coded, counts = _as_letters(texts), windows.tolist()
    seen: dict[str, tuple[int, int]] = {}
    for text, n, lo, hi in zip(coded, counts, first.tolist(), last.tolist(), strict=True):
        for s in range(n):
            stretch = text[s : s + WINDOW]
            a, b = seen.get(stretch, (lo, hi))
            seen[stretch] = (min(a, lo), max(b, hi))

    # Neighbouring stretches that the same document has first make one passage.
    automaton = ahocorasick.Automaton()
    for text, n in zip(coded, counts, strict=True):
        begin, owner = 0, None
        for s in range(n + 1):
            a, b = seen[text[s : s + WINDOW]] if s < n else (None, None)
            now = a if a != b else None
            if now != owner:
                if owner is not None:
                    automaton.add_word(text[begin : s + WINDOW - 1], (s - begin, owner))
                begin, owner = s, now

    out = np.full(int(windows.sum()), _NOBODY)
    if len(automaton):
        automaton.make_automaton()
        begin = 0
        for text, n in zip(coded, counts, strict=True):
            for end, (size, owner) in automaton.iter(text):
                at = begin + end - size - WINDOW + 2
                out[at : at + size] = np.minimum(out[at : at + size], owner)
            begin += n
    return out


def _kept(words: list[bytes], removed: np.ndarray) -> tuple[int, int, str]:
    kept = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if removed.any() else words
    return len(words), int(removed.sum()), b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Drop each word covered by 50 consecutive words that also start in a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    anything but ASCII white space, compared unchanged. Returns one row per input row:
    ``doc_id, n_words, n_removed, kept``, the kept words joined by single spaces. Stretches
    are judged on the input, not on what is left, and never cross documents. A null text has
    no words; texts under 50 words stay whole; rows with the same ``doc_id`` count as one
    document; a null ``doc_id`` comes last.
    """
    return _without_repeats(docs, chunk_bytes).drop("text_hash")


def _without_repeats(docs: DataFrame, chunk_bytes: int = 8 << 20) -> DataFrame:
    return mark_repeats(
        docs,
        word_units,
        split=bytes.split,
        join=b" ".join,
        gram=_GRAM,
        resolve=first_documents,
        finish=_kept,
        schema="n_words long, n_removed long, kept string",
        chunk_bytes=chunk_bytes,
    )


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars``, if there is one, to match.

    Documents without a repeated passage keep their text to the letter. A document that only
    repeats earlier ones stays, with an empty text. All other columns stay as they are.
    """
    cut = _without_repeats(docs).filter("n_removed > 0").select(F.struct("doc_id", "text_hash", "kept").alias("_cut"))
    # By text too: rows may share a doc_id, or have none.
    cut = cut.groupBy("_cut.doc_id", "_cut.text_hash").agg(F.first("_cut.kept").alias("kept"))
    names = {"doc_id": "_cut_id", "text_hash": "_cut_hash", "kept": "_cut_text"}
    cut = cut.withColumnsRenamed(names)
    same = docs["doc_id"].eqNullSafe(cut["_cut_id"]) & (F.xxhash64(docs["text"]) == cut["_cut_hash"])
    changed = {"text": F.coalesce(cut["_cut_text"], docs["text"])}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut["_cut_text"].isNull(), docs["n_chars"]).otherwise(F.length(cut["_cut_text"]).cast("long"))
    return docs.join(cut, same, "left").select(*[changed[c].alias(c) if c in changed else docs[c] for c in docs.columns])
