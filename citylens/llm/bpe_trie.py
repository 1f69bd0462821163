"""Byte-pair encoding of whole texts through a walk over the trie of their distinct words.

The last token of a prefix's encoding decides how the encoding goes on: a token
may follow another exactly if the pair, encoded together, stays that pair.  So the
encoding of a word is known from one state per prefix.  Sorted words visit the trie
of all words depth first, and a word starts from the states that it shares with
the word before it, which computes each shared prefix once.

Results equal those of the ``tokenizers`` library for vocabularies of its kind
"BPE with word ends" (``end_of_word_suffix``) over a byte-level alphabet.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citylens.llm.batches import portions
from citylens.llm.columns import read_table

# Bounds on what a task remembers of earlier texts; beyond them it starts afresh.
MAX_KEPT = 450_000
MAX_KEPT_PAIRS = 500_000
LONG_CHUNK = 100

# Python takes these four control characters for white space, vocabularies do not.
CONTROLS = re.compile(r"[\x1c-\x1f]")
CHUNK = re.compile(r"(?:\S|[\x1c-\x1f])+")


def chunks(text: str) -> list[str]:
    """The parts of ``text`` between white space; no token reaches over their ends."""
    return CHUNK.findall(text) if CONTROLS.search(text) else text.split()


class TrieEncoder:
    """Encoder and decoder of one vocabulary file; keeps the encodings of recent words until told to forget them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        # The lengths of the tokens inside and at the end of words, by their last three characters.
        lengths: dict[str, dict[str, set[int]]] = {"": {}, self.end: {}}
        for token in self.ids:
            letters = token.removesuffix(self.end)
            lengths[token[len(letters):]].setdefault(letters[-3:], set()).add(len(letters))
        # Shorter tokens may end there as well.
        self.lengths = {end: {k: sorted(v.union(*(table.get(k[i:], ()) for i in range(1, len(k)))), reverse=True) for k, v in table.items()}
                        for end, table in lengths.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: t for t, i in (self.ids | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # Normalising and splitting are the library's own, so that both know the same characters.
        library = Tokenizer.from_file(path)
        self.normalize, self.split_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        # The same pattern for printable ASCII, which the byte-level alphabet leaves as it is.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.plain = re.compile(pattern.replace("\\p{L}", "a-z").replace("\\p{N}", "0-9"))
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.edges: tuple[dict[str, list[tuple[str, float, float]]], ...] = ({}, {})
        self.forget()

    def forget(self) -> None:
        """Free what was kept of earlier texts."""
        self.follows: dict[int, bool] = {}
        self.forget_words()

    def forget_words(self) -> None:
        # Special tokens stand for themselves, by their ids.
        self.words: dict[str | int, bytes] = {i: array("I", [i]).tobytes() for i in self.special.values()}
        self.known: dict[str, bytes] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float, float]]:
        """The symbols at one end of ``token`` while it is built (``side`` 0: its start, 1: its end).

        Each with the rank of the merge that makes it and of the one that takes it up.
        """
        found = self.edges[side].get(token)
        if found is None:
            found, symbol, taken = [], token, float("inf")
            while symbol in self.halves:
                made = self.ranks[self.halves[symbol]]
                found.append((symbol, made, taken))
                symbol, taken = self.halves[symbol][side], made
            found.append((symbol, -1, taken))
            self.edges[side][token] = found
        return found

    def may_follow(self, before: str, token: str) -> bool:
        """Whether ``before`` and ``token`` stay as they are when encoded together.

        They do unless two symbols that meet at the boundary merge before either is
        taken up by a merge on its own side; of equal merges the left one comes first.
        """
        for x, made_x, taken_x in self.edge(before, 1):
            for y, made_y, taken_y in self.edge(token, 0):
                if made_x < taken_y and made_y < taken_x:
                    rank = self.ranks.get((x, y))
                    if rank is not None and rank < taken_x and rank <= taken_y:
                        return False
        return True

    def last_token(self, word: str, upto: int, last: list[str | None], end: str = "") -> str:
        """The last token of the encoding of ``word[:upto]``, from those of the shorter prefixes that it asks for.

        Encodings are unique, so the first token that fits is the one.  Long tokens are tried
        first, as they leave the fewest prefixes to look into.
        """
        ids, follows, lengths = self.ids, self.follows, self.lengths[end]
        ending = word[upto - 3 if upto > 3 else 0:upto]
        for length in lengths.get(ending) or lengths.get(ending[-2:]) or lengths.get(ending[-1:], ()):
            start = upto - length
            if start < 0:
                continue
            found = word[start:upto] + end
            token = ids.get(found)
            if token is not None:
                if not start:
                    return found
                before = last[start]
                if before is None:
                    before = last[start] = self.last_token(word, start, last)
                pair = ids[before] << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(before, found)
                if fits:
                    return found
        raise ValueError(f"the vocabulary does not cover {word!r}")

    def encode_words(self, words: Iterable[str]) -> None:
        """Put the ids of ``words`` (in the byte-level alphabet) among the known ones, walking their trie depth first."""
        ids, end = self.ids, self.end
        before: str = ""
        last: list[str | None] = [""]
        for word in sorted(words):
            size, shared = len(word), 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            last += [None] * (size - len(last))
            if size > LONG_CHUNK:
                # In order, so that no prefix has to ask for many others in turn.
                for upto in range(1, size):
                    last[upto] = last[upto] or self.last_token(word, upto, last)
            token = self.last_token(word, size, last, end)
            tokens, at = [ids[token]], size - len(token) + len(end)
            while at:
                token = last[at]
                tokens.append(ids[token])
                at -= len(token)
            tokens.reverse()
            self.words[word] = array("I", tokens).tobytes()
            before = word[:len(last) - 1]

    def pieces(self, chunk: str) -> list[str | int]:
        """The words of ``chunk`` in the byte-level alphabet, and the ids of special tokens in it."""
        if chunk.isascii() and chunk.isprintable() and "<|" not in chunk:
            if chunk.islower() and chunk.isalpha():
                return [chunk]
            return [chunk.lower()] if chunk.isalpha() else self.plain.findall(chunk.lower())
        found: list[str | int] = []
        for part in self.split_special.split(chunk):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += [word for word, _ in self.split_words(self.normalize(part))]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers; special tokens in a text keep their own ids."""
        if len(self.known) > MAX_KEPT or len(self.words) > MAX_KEPT:
            self.forget_words()
        if len(self.follows) > MAX_KEPT_PAIRS:
            self.follows = {}
        parts = [chunks(text) for text in texts]
        new = {c: self.pieces(c) for c in set().union(*parts) - self.known.keys()}
        self.encode_words(set(chain.from_iterable(new.values())) - self.words.keys())
        ids_of = self.words.__getitem__
        for chunk, found in new.items():
            self.known[chunk] = ids_of(found[0]) if len(found) == 1 else b"".join(map(ids_of, found))
        encoded = [b"".join(map(self.known.__getitem__, p)) for p in parts]
        for chunk in new:
            if len(chunk) > LONG_CHUNK:
                del self.known[chunk]
        return encoded

    def decode(self, ids: bytes) -> str:
        """The token strings of ``ids`` with a space between them, as these vocabularies define no other decoder."""
        return " ".join(map(self.strings.__getitem__, array("I", ids)))


@functools.lru_cache(maxsize=2)
def encoder_of(path: str) -> TrieEncoder:
    """The encoder of a vocabulary file, loaded once in each worker process."""
    return TrieEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder`` (default: what TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_batches(path: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The ids of all texts of ``batches`` in order, by portions: those of a whole batch take more memory than the vocabulary."""
    encoder = encoder_of(path)
    try:
        for batch in batches:
            for part in portions(x.as_py() for x in batch):
                yield pa.array(encoder.encode(part), pa.binary())
    finally:
        encoder.forget()


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text`` as little-endian unsigned 32-bit integers.

    ``path`` is read by every worker, so it must exist on all of them.  NULL and
    empty texts have no ids.  Rows are encoded one by one and never split, and a
    column of that name is replaced.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(path, batches)

    return docs.withColumn("token_ids", encode(F.col(text)))


def decode_documents(docs: DataFrame, path: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that ``ids`` stand for; empty for NULL."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(path)
        for batch in batches:
            yield pd.Series([encoder.decode(x or b"") for x in batch], dtype=object)

    return docs.withColumn("decoded", decode(F.col(ids)))


def round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with both ``token_ids`` and ``decoded``, as the two functions above give them.

    One worker does both with one copy of the vocabulary, which takes half the
    memory of two passes.  Columns of those names are replaced.
    """
    @F.pandas_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(path)
        try:
            for batch in batches:
                ids = [x for part in portions(batch) for x in encoder.encode(part)]
                yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(x) for x in ids]}, dtype=object)
        finally:
            encoder.forget()

    others = [f"`{c}`" for c in docs.columns if c not in ("token_ids", "decoded")]
    return docs.select(*others, both(F.col(text)).alias("token_ids")).select(*others, "token_ids.*")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digests of every document's tokens and of what they decode to."""
    path = vocabulary_path()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return round_trip(docs, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
