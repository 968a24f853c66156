"""Near-duplicate documents by min-max hashing of word shingles.

A document is its set of five-word shingles. Each permutation of the shingle hashes gives
two signature values, its smallest and its largest, so 64 permutations fill 128 places.
Both agree between two documents with a chance equal to their similarity. Five values form
a band; documents that share a band are compared on their full sets, and links join them
into groups.

No band is cut short, however many documents share it, and none is expanded into rows of
pairs. Documents with equal sets act as one. Two rounds compare a band's documents with a
few pivots only; then every band whose documents are by then in one group is done. The
documents of the bands left over meet in blocks of bounded size, each compared inside one
task, except for blocks that lie in one and the same group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.storage import broadcast_below, written

SHINGLE_WORDS = 5
LINK_PERCENT = 85
PERMUTATIONS = 64
BAND_VALUES = 5
SLICE_BYTES = 1 << 20
COMPARED_TOGETHER = 500
PIVOTS = (1, 3)
BLOCK_SHINGLES = 100_000
MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; fewer words than a shingle count as one."""
    words, counts = W.word_hashes(texts, lower=True)
    at, row = W.windows_of_rows(counts, size)
    hashes = W.window_hashes(words, size)[at] if len(at) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(row, np.arange(len(counts) + 1))
    ends = np.cumsum(counts)
    return [np.unique(hashes[bounds[i]:bounds[i + 1]]) if n >= size
            else W.window_hashes(words[ends[i] - n:ends[i]], n) if n else np.zeros(0, np.uint64)
            for i, n in enumerate(counts)]


def band_keys(sets: list[np.ndarray], permutations: int, band: int) -> np.ndarray:
    """One row of band keys for each non-empty set, from its minima and maxima."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = W.mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    values = np.empty((2 * permutations, len(sets)), np.uint64)
    for i, factor in enumerate(factors):
        permuted = flat * factor
        values[i] = np.minimum.reduceat(permuted, starts)
        values[permutations + i] = np.maximum.reduceat(permuted, starts)
    keys = []
    for at in range(0, len(values) - band + 1, band):
        key = np.full(len(sets), at + 1, np.uint64)
        for row in values[at:at + band]:
            key = W.mix(key * np.uint64(W.BYTE_BASE) + row)
        keys.append(key)
    return np.array(keys).T.astype(np.int64)


def _signatures(docs: DataFrame, size: int, permutations: int, band: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            _, offsets = W.text_buffers(batch["text"])
            for start, stop in W.slices(offsets, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part["text"], size)
                some = [s for s in sets if len(s)]
                keys = iter(band_keys(some, permutations, band).tolist() if some else [])
                # Two sums over the set tell apart sets of equal size.
                marks = np.array([[s.sum(), W.mix(s.copy()).sum()] for s in sets], np.uint64).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(marks[:, 0]),
                    pa.array(marks[:, 1]), pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "mark_a", "mark_b", "keys"])

    return docs.mapInArrow(run, f"id {kind}, n_shingles long, mark_a long, mark_b long, keys array<long>")


def _visits(docs: DataFrame, visits: DataFrame, fields: list[str], size: int) -> DataFrame:
    """Send the shingle set of each document to all places it has to visit.

    ``visits`` has the column ``visitor`` and those named in ``fields``; these return with
    ``b`` (the visitor) and ``shingles``. Every text is hashed once.
    """
    types = dict(visits.dtypes)
    visits = written(visits.groupBy("visitor").agg(F.collect_list(F.struct(*fields)).alias("visits")), "visits")
    rows, structs = visits.agg(F.count("*"), F.coalesce(F.sum(F.size("visits")), F.lit(0))).first()
    visits = broadcast_below(visits, 40 * rows + 16 * (len(fields) + 1) * structs)  # else the texts are shuffled

    def send(batches):
        for batch in batches:
            _, offsets = W.text_buffers(batch["text"])
            for start, stop in W.slices(offsets, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                owner = np.repeat(np.arange(len(part)), part["visits"].value_lengths().to_numpy(False))
                flat = part["visits"].flatten()
                sets = [s.tobytes() for s in shingle_sets(part["text"], size)]
                for at in range(0, len(owner), 1000):  # small batches: a set may go to many places
                    some = owner[at:at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [*(flat.field(f).slice(at, len(some)) for f in fields), part["id"].take(pa.array(some)),
                         pa.array([sets[i] for i in some], pa.binary())], [*fields, "b", "shingles"])

    return (docs.join(visits, F.col("id") == F.col("visitor")).select("id", "text", "visits").mapInArrow(
        send, ", ".join(f"{f} {types[f]}" for f in fields) + f", b {types['visitor']}, shingles binary"))


def links_of_pairs(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs(a, b)`` whose full shingle sets overlap by ``percent`` of their union or more."""
    kind = docs.schema["id"].dataType.simpleString()
    # A document that meets very many others does so in several places at once.
    places = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("places"))
    placed = pairs.join(places, "a").withColumn("place", F.pmod(F.xxhash64("b"), "places"))
    visits = placed.select(F.col("b").alias("visitor"), "a", "place", F.lit(1).alias("turn")).union(
        placed.select(F.col("a").alias("visitor"), "a", "place", F.lit(0).alias("turn")).distinct())

    def compare(batches):
        host, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for i, (a, place, turn, data) in enumerate(zip(*(batch[c].to_pylist() for c in ("a", "place", "turn")),
                                                           batch["shingles"])):
                other = np.frombuffer(data.as_buffer(), np.uint64)
                if not turn:
                    host, own = (a, place), other
                elif host == (a, place):
                    near = np.minimum(np.searchsorted(own, other), len(own) - 1)
                    both = int(np.count_nonzero(own[near] == other))
                    if 100 * both >= percent * (len(own) + len(other) - both):
                        found.append(i)
            yield batch.select(["a", "b"]).take(pa.array(found, pa.int64()))

    return (_visits(docs, visits, ["a", "place", "turn"], size)
            .repartition("a", "place").sortWithinPartitions("a", "place", "turn")
            .mapInArrow(compare, f"a {kind}, b {kind}").distinct())


def groups_among(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first one that links of ``percent`` or more lead to."""
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, size = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.array([len(s) for s in sets])
    shared = counts > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), MATRIX_COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + MATRIX_COLUMNS])
        holds = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        holds[row[lo:hi], column[lo:hi] - at] = 1
        both += holds @ holds.T
    linked = 100 * both.astype(np.int64) >= percent * (size[:, None] + size[None, :] - both.astype(np.int64))
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if (lower >= first).all():
            return first
        first = np.minimum(first, lower)


def links_in_blocks(docs: DataFrame, bands: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join the groups left in each band, as few as connect what is linked."""
    kind = docs.schema["id"].dataType.simpleString()
    groups = bands.groupBy("key", "group").agg(F.sum("n").alias("weight"))
    large = F.col("weight") > BLOCK_SHINGLES
    small = groups.groupBy("key").agg(F.sum(F.when(~large, F.col("weight"))).alias("small_weight"))
    # A large group has blocks of its own; small groups share blocks.
    members = (bands.join(groups, ["key", "group"]).join(small, "key").select(
        "key", "id", F.when(large, F.col("group")).alias("owner"),
        F.when(large, F.pmod(F.xxhash64("id"), F.ceil(F.col("weight") / BLOCK_SHINGLES)))
        .otherwise(F.pmod(F.xxhash64("group"), F.ceil(F.col("small_weight") / BLOCK_SHINGLES))).alias("part")))
    blocks = members.select("key", "owner", "part").distinct()
    other = blocks.select("key", F.col("owner").alias("owner2"), F.col("part").alias("part2"))
    low, high = F.struct("owner", "part"), F.struct(F.col("owner2").alias("owner"), F.col("part2").alias("part"))
    meetings = blocks.join(other, "key").where(F.col("owner").isNull() | ~F.col("owner").eqNullSafe(F.col("owner2"))).select(
        "key", "owner", "part", F.xxhash64("key", F.least(low, high), F.greatest(low, high)).alias("place"))
    visits = members.join(meetings, (members["key"] == meetings["key"]) & (members["part"] == meetings["part"])
                          & members["owner"].eqNullSafe(meetings["owner"])).select(F.col("id").alias("visitor"), "place")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        first = groups_among(sets, percent)
        found = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": table["b"].take(pa.array(first[found])), "b": table["b"].take(pa.array(found))})

    return (_visits(docs, visits.distinct(), ["place"], size).groupBy("place")
            .applyInArrow(compare, f"a {kind}, b {kind}").distinct())


def connected(edges: DataFrame) -> DataFrame:
    """``member`` and ``root`` (the smallest id reachable) of every linked id but the roots.

    Each step points all neighbours of an id at the smallest id among them, first the
    larger neighbours and then the smaller ones, until only stars are left.
    """
    stars, mark = written(edges.select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("root"))
                          .where("member <> root").distinct(), "stars"), None
    while True:
        both = stars.union(stars.select("root", "member")).toDF("x", "y")
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("low"))
        large = both.where("y > x").join(least, "x").select(F.col("y").alias("member"), F.col("low").alias("root")).union(
            stars.join(least, stars["member"] == least["x"]).select("member", F.col("low").alias("root"))).distinct()
        low = large.groupBy("member").agg(F.min("root").alias("low"))
        small = large.join(low, "member")
        stars = written(small.select(F.col("root").alias("member"), F.col("low").alias("root")).where("member <> root")
                        .union(low.select("member", "low")).distinct(), "stars")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("member", "root"))).first()
        if now == mark:
            return stars
        mark = now


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                link_percent: int = LINK_PERCENT, permutations: int = PERMUTATIONS,
                band_values: int = BAND_VALUES) -> DataFrame:
    """Group documents that are linked by a similarity of ``link_percent`` or more.

    Returns one row for each input row: ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id that links lead to, its own included) and ``kept`` (whether
    that is its own). Letters A-Z count as lower case. Null and empty texts have no shingles
    and link with nothing; a text of under five words is one shingle. Rows that repeat an id
    share its group; a row with a null id stays alone, with a null ``component_id``, kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = written(_signatures(docs, shingle_words, permutations, band_values), "signatures")
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = written(described.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
                      .agg(F.min("id").alias("speaker"), F.first("keys").alias("keys")), "classes")
    bands = classes.select(F.explode("keys").alias("key"), F.col("speaker").alias("id"), F.col("n_shingles").alias("n"))
    shared = bands.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    bands = written(bands.join(shared, "key").withColumn("group", F.col("id")), "bands")
    stars = None
    for pivots_of_band in (*PIVOTS, None):
        if bands.isEmpty():
            break
        if pivots_of_band:
            pivots = bands.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(pivots_of_band)).alias("part")).agg(
                F.min(F.struct("id", "n", "group")).alias("pivot")).drop("part")
            pairs = (bands.join(pivots, "key")
                     .where((F.col("group") != F.col("pivot.group"))
                            & (100 * F.least("n", "pivot.n") >= link_percent * F.greatest("n", "pivot.n")))
                     .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct())
            links = links_of_pairs(docs, written(pairs, "pairs"), shingle_words, link_percent)
            bands = bands.join(pivots.select("key", F.col("pivot.id").alias("id")), ["key", "id"], "left_anti")
        else:
            links = links_in_blocks(docs, bands, shingle_words, link_percent)
        stars = connected(links if stars is None else links.union(stars))
        if pivots_of_band:
            bands = bands.drop("group").join(stars, F.col("id") == F.col("member"), "left").select(
                "key", "id", "n", F.coalesce("root", "id").alias("group"))
            open_bands = (bands.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                          .where("low < high").select("key"))
            bands = written(bands.join(open_bands, "key"), "bands")

    result = described.drop("keys").join(classes.drop("keys"), same, "left")
    if stars is not None:
        result = result.join(stars, F.col("speaker") == F.col("member"), "left")
    else:
        result = result.withColumn("root", F.lit(None).cast(docs.schema["id"].dataType))
    group = F.when(F.col("id").isNotNull(), F.coalesce("root", "speaker", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", group.alias("component_id"),
                         F.col("id").eqNullSafe(group).alias("kept"))
