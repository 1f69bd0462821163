"""Fingerprints of documents that agree in proportion to how little has to be edited (order MinHash).

Every stretch of ``LENGTH`` characters counts with its number among equal ones in
the text.  Each of ``TUPLES`` hash functions selects the two least of them, which
stay in the order in which the text has them, and their hash is one entry of the
fingerprint.  So entries agree only where two texts share the same stretches, as
often and in the same order: moving a passage changes the fingerprint, which a set
of stretches would not show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH, TUPLES = 8, 64  # a power of two, and any number
# Hexadecimal digits of an entry.
DIGITS = 4
# Places that all hash functions look at in one go.
BLOCK = 4096

_RANDOM = np.random.default_rng(20_000)
_FACTORS = _RANDOM.integers(0, 1 << 32, (TUPLES, 1), np.uint32) | np.uint32(1)
_NUMBER = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = [np.uint64(pow(int(_NUMBER), 1 << i, 1 << 64)) for i in range(LENGTH.bit_length() - 1)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def numbered_stretches(text: str) -> np.ndarray:
    """32-bit hashes of all stretches of ``text`` in order, each with its number among equal ones.

    A shorter text is one stretch.
    """
    hashes = np.frombuffer(text.ljust(LENGTH, "\0").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    # Hashes of one character become those of two, four and eight.
    for i, weight in enumerate(_WEIGHTS):
        hashes = hashes[:-(1 << i)] * weight + hashes[1 << i:]
    hashes = _mixed(hashes)
    inorder = np.sort(hashes)
    several = np.unique(inorder[1:][inorder[1:] == inorder[:-1]])
    if len(several):
        place = np.searchsorted(several, hashes).clip(max=len(several) - 1)
        again = np.flatnonzero(several[place] == hashes)
        again = again[np.argsort(place[again], kind="stable")]
        first = np.searchsorted(place[again], place[again])
        hashes[again] += (np.arange(len(again)) - first).astype(np.uint64) * _NUMBER
    return (_mixed(hashes) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """The entries of ``text`` one after the other; empty for an empty text."""
    if not text:
        return ""
    stretches = numbered_stretches(text)
    every = np.arange(TUPLES)
    values, places = [], []
    for at in range(0, len(stretches), BLOCK):
        hashed = stretches[None, at:at + BLOCK] * _FACTORS
        for _ in range(min(2, hashed.shape[1])):
            least = hashed.argmin(axis=1)
            values.append(hashed[every, least])
            places.append(least + at)
            hashed[every, least] = 0xFFFFFFFF
    order = np.argsort(np.array(values), axis=0, kind="stable")[:2]
    chosen = stretches[np.sort(np.take_along_axis(np.array(places), order, axis=0), axis=0)].astype(np.uint64)
    entries = _mixed((chosen[0] << np.uint64(32)) | chosen[-1]) >> np.uint64(64 - 4 * DIGITS)
    return entries.astype(f">u{DIGITS // 2}").tobytes().hex()


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as column ``name``, which replaces one of that name.

    Equal texts have equal fingerprints, those of NULL and empty texts are empty.
    Texts are read whole, each on its own.
    """
    @F.pandas_udf("string")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t or "") for t in batch], dtype=object)

    return docs.withColumn(name, prints(F.col(text)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of entries in which two fingerprints agree, 0 to 1; 1 for two empty ones, NULL if one is NULL."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    agree = F.filter(F.sequence(F.lit(1), F.lit(TUPLES * DIGITS), F.lit(DIGITS)),
                     lambda i: F.substring(a, i, F.lit(DIGITS)) == F.substring(b, i, F.lit(DIGITS)))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.size(agree) / TUPLES)
