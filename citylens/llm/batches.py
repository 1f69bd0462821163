"""Bounded portions of text for the operators that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

PORTION_CHARS = 1_000_000


def portions(texts: Iterable[str | None], max_chars: int = PORTION_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``max_chars`` characters; a longer text stands alone, whole.

    NULL texts are empty ones.  What an operator derives from a list (words,
    ids, hashes) takes several times the memory of the text itself, so it must not
    grow with the number of rows in a batch.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > max_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
