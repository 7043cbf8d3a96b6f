"""Document fingerprints by one-permutation MinHash, as Spark expressions.

Every word shingle is hashed once and falls into one of ``BINS`` bins by its hash, and each
bin keeps its smallest hash. Empty bins are filled by optimal densification: each borrows
from a full bin that hashes of the two bins pick, by the same rule for every text. Only the
low ``BITS`` bits of each bin are stored, packed as hexadecimal text. When two fingerprints
are compared, the share of bins that agree by chance is taken out again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BINS = 128
BITS = 8
#: A hash's bin is its top seven bits, as a signed number from -64 to 63.
_TOP = 57


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text's word shingles: two hexadecimal digits for each bin.

    A text of fewer than five words is one shingle. One without words has zeros only.
    """
    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) == 0, F.lit("0" * (2 * BINS))).otherwise(_let(_smallest(h), _packed)),
    )


def _smallest(words: Column) -> Column:
    """Smallest shingle hash of every bin that has one, in order of the bins."""
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]),
    )

    def first_of_bins(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda h, i: (i == 0) | (F.shiftright(h, _TOP) != F.shiftright(F.get(ordered, i - 1), _TOP))
        )

    return _let(F.sort_array(shingles), first_of_bins)


def _packed(smallest: Column) -> Column:
    low = (1 << BITS) - 1

    def borrowed(at: Column) -> Column:
        """Low bits of the full bin whose hash with this bin is smallest."""
        return F.array_min(
            F.transform(
                smallest,
                lambda h: F.xxhash64(at, F.shiftright(h, _TOP)).bitwiseAND(F.lit(~low)).bitwiseOR(h.bitwiseAND(F.lit(low))),
            )
        )

    def of_bin(bins: Column, at: Column) -> Column:
        place = F.array_position(bins, at)
        return F.when(place > 0, F.get(smallest, place.cast("int") - 1)).otherwise(borrowed(at))

    every = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
    filled = F.when(F.size(smallest) == BINS, smallest).otherwise(
        _let(F.transform(smallest, lambda h: F.shiftright(h, _TOP)), lambda bins: F.transform(every, lambda at: of_bin(bins, at)))
    )
    return F.lower(F.array_join(F.transform(filled, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(low))), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two texts from their fingerprints, from 0 to 1."""
    places = [2 * k + 1 for k in range(BINS)]
    same = sum((F.substring(a, k, 2) == F.substring(b, k, 2)).cast("int") for k in places) / F.lit(float(BINS))
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text; null texts count as empty.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Equal texts have equal
    fingerprints, so repeated rows and copies do too.
    """
    return docs.select("doc_id", fingerprint(F.coalesce("text", F.lit(""))).alias("fingerprint"))
