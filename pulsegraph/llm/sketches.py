"""Threshold-scaled sketches of texts.

A sketch keeps every word shingle whose hash lies below a fixed fraction of the
hash range. Its size follows the text, so a short text can be found inside a
very long one, and the sketch of two texts together is the union of theirs.
All functions build column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used
    inside nested functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: str | Column, words: int = 5, scale: int = 2) -> Column:
    """Ascending distinct 32-bit hashes of one in ``scale`` shingles.

    Case and the kind of white space do not count. Whether a shingle is kept depends on
    its own hash alone, so what a short text keeps is kept by every longer one that holds
    it. A text with fewer than ``words`` words is one shingle, which is always kept. Texts
    without words, and null, have an empty sketch; so has one in ``scale ** n`` of the texts
    with only ``n`` shingles. A larger ``scale`` makes smaller sketches, for longer texts.
    """
    text = F.col(text) if isinstance(text, str) else text
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    limit = -(1 << 63) + (1 << 64) // scale

    def shingled(h: Column) -> Column:
        last = F.greatest(F.size(h) - words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(words))))

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    chosen = _once(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
                   .when(F.size(h) < words, shingled(h)).otherwise(F.filter(shingled(h), lambda x: x < F.lit(limit))))
    return F.array_sort(F.array_distinct(F.transform(chosen, lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)))))


def as_text(s: str | Column) -> Column:
    """A sketch as a string of 8 hexadecimal digits a hash."""
    return F.array_join(F.transform(s, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def merge(a: str | Column, b: str | Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.array_sort(F.array_union(a, b))


def similarity(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, F.lit(1.0)).otherwise(both / total)


def containment(a: str | Column, b: str | Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))
