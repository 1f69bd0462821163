"""Near-duplicate documents: compressed MinHash registers find them, whole shingle sets confirm them.

One hash per shingle fills 128 registers per document.  A register keeps the
least hash of its range as leading zeros and ten further bits (HyperMinHash).
Bands of registers that agree bring documents together, and the registers
estimate their similarity.  What may be linked at all forms groups, and inside
each group whole shingle sets decide.

Copies never meet in pairs: equal shingle sets are one node, and the members of a
band are first compared only with its least one.  Where all look alike they are
connected already.  In every other band all members are searched for links, in
tasks of bounded size that pass by what they have connected.  Where a common passage
fills bands with more texts than a task compares, texts meet those of about their own size, part by part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.batches import portions
from citylens.llm.columns import free_name, read_table
from citylens.operators.graph import component_labels
from citylens.operators.joins import sized_broadcast

REGISTERS, MANTISSA = 128, 10
# Registers to a band.  Small sets leave most registers empty, so they also get wider bands.
WIDTHS, SMALL_SET = (5, 15, 42), 64
# Standard deviations that an estimate may lie below the wanted similarity and still count as a possible link.
DEVIATIONS = 4.5
# Registers that rule out most pairs before all are compared.
HEAD = 32
# Members of a band, and documents of a group, that are compared in one task; more of them are compared part by part.
BAND_ROWS = GROUP_ROWS = 20_000
# Members of a band without a common likeness from which on they are dealt by the sizes of their sets.
LARGE_BAND = BAND_ROWS
# Characters that are cut into words at once.  The arrays for many more outgrow the processor's cache.
PIECE_CHARS = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
BLANK = re.compile(r"[\t-\r ]")


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, with A-Z as a-z, and the number of words in each text."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += 32
    blank = np.isin(data, [32, *range(9, 14)])
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    inverse = np.full(len(data) + 1, _INVERSE)
    inverse[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((table[data] + np.uint64(1)) * np.cumprod(powers)[:-1])))
    hashes = mixed((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts])
    bounds = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def _pieces(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PIECE_CHARS`` characters that end at white space, where there is any."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        blank = BLANK.search(text, start + PIECE_CHARS)
        end = blank.end() if blank else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def text_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`word_hashes`; a long text is taken piece by piece, as hashing needs many times its memory."""
    if len(texts) != 1 or len(texts[0]) <= PIECE_CHARS:
        return word_hashes(texts)
    hashes = np.concatenate([word_hashes([piece])[0] for piece in _pieces(texts[0])])
    return hashes, np.array([len(hashes)])


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of all texts, as hashes sorted by text, and their number in each.

    A text of fewer words has one shingle of all of them, one without words none.
    """
    words, counts = text_words(texts)
    first = np.cumsum(counts) - counts
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    whole = np.zeros(len(words), np.uint64)
    for i, f in enumerate(factors):
        whole += padded[i:i + len(words)] * f
    left = np.repeat(first + counts, counts) - np.arange(len(words))
    # A text has a shingle for each word that enough others follow; a shorter one has one in all.
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    t = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    h = np.empty(len(t), np.uint64)
    h[counts[t] >= size] = mixed(whole[left >= size])
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        total = np.full(len(short), n, np.uint64)
        for i in range(n):
            total += words[first[short] + i] * factors[i]
        h[ends[short] - 1] = mixed(total)
    # Sorting text by text is several times faster than sorting by text and hash.
    for start, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        h[start:end].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return h[new], np.bincount(t[new], minlength=len(texts))


def registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compressed registers of each set, 0 for an empty one: leading zeros, then the bits after the first 1."""
    text = np.repeat(np.arange(len(counts)), counts)
    bits = 64 - (REGISTERS.bit_length() - 1)
    place = (hashes >> np.uint64(bits)).astype(np.int64)
    cell = text * REGISTERS + place
    least = np.ones(len(cell), bool)
    least[1:] = cell[1:] != cell[:-1]
    rest = (hashes[least] & np.uint64((1 << bits) - 1)) | np.uint64(1 << MANTISSA)
    top = np.frexp(rest.astype(np.float64))[1] - 1
    tail = (rest >> (np.maximum(top, MANTISSA) - MANTISSA).astype(np.uint64)) & np.uint64((1 << MANTISSA) - 1)
    out = np.zeros(len(counts) * REGISTERS, np.uint16)
    out[cell[least]] = ((bits - top) << MANTISSA) | tail.astype(np.int64)
    return out.reshape(-1, REGISTERS)


def band_keys(regs: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """For each set the hashes of its bands that hold anything."""
    keys, held = [], []
    for width in WIDTHS:
        n = REGISTERS // width
        cut = regs[:, :n * width].reshape(len(regs), n, width).astype(np.uint64)
        factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        keys.append(mixed((mixed(cut + np.uint64(width)) * factors).sum(axis=2) + np.arange(n, dtype=np.uint64) * _BASE))
        held.append(cut.any(axis=2) & ((width == WIDTHS[0]) | (counts < SMALL_SET))[:, None])
    all_keys, all_held = np.hstack(keys).view(np.int64), np.hstack(held)
    return [k[h] for k, h in zip(all_keys, all_held, strict=True)]


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of pairs of register rows, less what agrees by chance, and the registers it rests on."""
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=1), 1)
    chance = 1 / (3 << MANTISSA)
    return (((a == b) & (a != 0)).sum(axis=1) / used - chance) / (1 - chance), used


def may_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of register rows may belong to sets that share ``percent`` of their union."""
    estimate, used = similarity(a, b)
    wanted = percent / 100
    return estimate >= wanted - DEVIATIONS * np.sqrt(wanted * (1 - wanted) / used)


def possible_groups(regs: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each register row, where rows are linked that :func:`may_link`.

    A row is compared only with those that are not yet in a component, and with
    most of them only by its first registers.
    """
    label, free = np.full(len(regs), -1), np.arange(len(regs))
    # The first registers stand in columns, which is faster to compare.
    heads = np.ascontiguousarray(regs[:, :HEAD].T)
    filled = np.count_nonzero(heads, axis=0)
    used, wanted = np.arange(HEAD + 1), percent / 100
    least = used * wanted - DEVIATIONS * np.sqrt(used * wanted * (1 - wanted))
    for component in range(len(regs)):
        if label[component] >= 0:
            continue
        label[component] = component
        queue = [component]
        while queue:
            is_open = label[free] < 0
            if 8 * np.count_nonzero(is_open) < 7 * len(free):
                free, heads, filled = free[is_open], heads[:, is_open], filled[is_open]
            one = regs[queue.pop()]
            own = one[:HEAD, None]
            same = np.add.reduce((heads == own) & (own != 0), axis=0, dtype=np.uint8)
            near = free[same >= least[np.maximum(filled, np.count_nonzero(own))]]
            near = near[label[near] < 0]
            near = near[may_link(one[None, :], regs[near], percent)]
            label[near] = component
            queue.extend(near.tolist())
    return label


def connected(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each set, where sets are linked that share at least ``percent`` of their union.

    Every set is compared with all that are not yet in a component, so what is
    connected is never compared again.
    """
    label = np.full(len(counts), -1)
    ids = np.unique(hashes, return_inverse=True)[1]
    bounds = np.concatenate(([0], np.cumsum(counts)))
    marked = np.zeros(ids.max(initial=-1) + 1, np.int64)
    free, flat = np.flatnonzero(counts > 0), ids
    queue: list[int] = []
    component = -1
    while True:
        is_open = label[free] < 0
        if not is_open.all():
            flat, free = flat[np.repeat(is_open, counts[free])], free[is_open]
        if not len(free):
            return label
        if not queue:
            component = free[0]
            label[component] = component
            queue.append(component)
            continue
        one = queue.pop()
        own = ids[bounds[one]:bounds[one + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[flat], np.cumsum(counts[free]) - counts[free])
        marked[own] = 0
        linked = free[100 * shared >= percent * (counts[one] + counts[free] - shared)]
        label[linked] = component
        queue.extend(linked.tolist())


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``key`` (id and text hash) with the number ``n`` of shingles, the set's fingerprint ``a``, ``b``, its registers and bands."""
    @F.pandas_udf("n long, a long, b long, registers binary, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in portions(batch, PIECE_CHARS):
                hashes, counts = shingle_sets(part, size)
                ends = np.cumsum(counts)
                prints = []
                for salt in (1, 2):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(salt)))))
                    prints.append((sums[ends] - sums[ends - counts]).view(np.int64))
                regs = registers(hashes, counts)
                rows.append(pd.DataFrame({"n": counts, "a": prints[0], "b": prints[1],
                                          "registers": [r.tobytes() for r in regs], "bands": band_keys(regs, counts)}))
            yield pd.concat(rows) if rows else pd.DataFrame({"n": [], "a": [], "b": [], "registers": [], "bands": []})

    return docs.select(_row_key().alias("key"), sketch("text").alias("s")).select("key", "s.*")


def _row_key() -> Column:
    """What tells rows apart: a missing id comes last, and of rows that share an id the text decides."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def _in_parts(members: DataFrame, group: str, rows: int) -> DataFrame:
    """``members`` of groups dealt to tasks ``p``, ``q``: a group of more than ``rows`` is cut, and every two parts meet once."""
    parts = F.ceil(F.col("members") / rows).cast("int")
    sized = members.join(members.groupBy(group).agg(F.count("*").alias("members")), group).withColumn("parts", parts)
    return (sized.withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 OR own != other")
            .select("id", group, F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")))


def _possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x``, ``y`` that connect all sets which share a band and look similar enough."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series(may_link(x, y, percent))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        label = possible_groups(np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(-1, REGISTERS), percent)
        return pd.DataFrame({"x": ids[label], "y": ids})[ids[label] != ids]

    registers = sets.select("id", "registers")
    banded = sets.select("id", F.explode("bands").alias("band"), "n")
    least = banded.groupBy("band").agg(F.min("id").alias("x"), F.count("*").alias("held")).where("held > 1")
    members = banded.join(least, "band").select("band", "held", "x", F.col("id").alias("y"), "n").checkpoint()
    pairs = (members.where("x != y").select("x", "y").distinct()
             .join(registers.toDF("x", "rx"), "x").join(registers.toDF("y", "ry"), "y")
             .where(alike("rx", "ry")).select("x", "y").checkpoint())
    apart = members.where("x != y").join(pairs, ["x", "y"], "left_anti").select("band").distinct()
    # Linked sets differ in size by less than one step, so each meets those of its own step and of both beside it.
    step = F.floor(F.ln("n") / (math.log(100 / percent) + 1e-9))
    steps = F.when(F.col("held") > LARGE_BAND, F.array(step, step + 1)).otherwise(F.array(F.lit(0).cast("long")))
    unsettled = (members.join(apart, "band", "left_semi").select(F.col("y").alias("id"), "band", F.explode(steps).alias("step"))
                 .select("id", F.xxhash64("band", "step").alias("band")))
    found = (_in_parts(unsettled, "band", BAND_ROWS).join(registers, "id")
             .groupBy("band", "p", "q").applyInPandas(search, "x long, y long"))
    # A set may have a link for every band: its partners are linked through the least of them instead, mostly the same one.
    partners = pairs.unionByName(found).groupBy("y").agg(F.collect_set("x").alias("xs"))
    return (partners.select(F.array_min("xs").alias("x"), F.explode(F.array_append("xs", F.col("y"))).alias("y"))
            .where("x != y").distinct())


def _links(texts: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``id``, ``to`` that connect what whole shingle sets connect within each group."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id")
        parts = [shingle_sets(part, size) for part in portions(rows["text"], PIECE_CHARS)]
        label = connected(np.concatenate([h for h, _ in parts]), np.concatenate([c for _, c in parts]), percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "to": ids[label]})[(label >= 0) & (ids[label] != ids)]

    tasks = texts.join(_in_parts(groups, "component_id", GROUP_ROWS), "id")
    return tasks.groupBy("component_id", "p", "q").applyInPandas(link, "id long, to long")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key`` and ``n`` of each row with ``first``, the least key of its group (NULL without words)."""
    rows = _sketches(docs, size).checkpoint()
    same = ["a", "b", "n"]
    sets = (rows.where("n > 0").groupBy(*same)
            .agg(F.min("key").alias("first"), F.any_value("registers").alias("registers"), F.any_value("bands").alias("bands"))
            .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    groups = component_labels(_possible_links(sets, percent), "x", "y").checkpoint()
    wanted = sets.join(groups, "id", "left_semi").select("id", F.col("first").alias("key"))
    texts = docs.select(_row_key().alias("key"), "text").join(sized_broadcast(wanted), "key").select("id", "text")
    labels = component_labels(_links(texts, groups, size, percent), "id", "to")
    placed = sets.join(labels, "id", "left").select(*same, "first", F.coalesce("component_id", "id").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    return rows.select("key", *same).join(placed.drop("first").join(firsts, "component"), same, "left").select("key", "n", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents (``doc_id``, ``text``) are linked when their sets of distinct
    shingles of ``shingle_words`` words share at least ``percent`` of their union.
    ``component_id`` is the least id that links lead to, and the document of that
    id is ``kept``.  A text of fewer words has one shingle, the whole of it.
    Without words (or NULL) it is linked with nothing and kept.  Rows that repeat
    are linked like any equal texts, and rows that share an id but no text are
    documents of their own.  A row without an id joins the group of its text; a
    group without any id has none.
    """
    component = F.when(F.col("first").isNull(), F.col("key.doc_id")).otherwise(F.col("first.doc_id"))
    return _grouped(docs, shingle_words, percent).select(
        "key.doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("key.doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the least id.

    Documents that resemble no other all stay, whatever their ids (NULL or
    shared); of rows with the same id and text one stays.
    """
    key = free_name(docs, "row_key")
    kept = _grouped(docs, shingle_words, percent).where("first IS NULL OR first = key").select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, _row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three words and a similarity of 0.85."""
    return near_duplicates(read_table(spark, base_dir, "documents").select("doc_id", "text"), 3, 85)
