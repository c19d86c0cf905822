"""Groups of near-identical texts.

Two texts are linked if the sets of their five-word shingles have a similarity
(size of the intersection over size of the union) of 0.75 or more; a group is
everything that links connect.

MinHash samples of each set are cut into bands, and texts that agree on a whole
band are candidates. Each text also folds up to 4096 MinHash samples into a parity
bitmap (an odd sketch). The number of bits in which two sketches differ estimates
how many samples differ, most precisely where similarity is high, and sorts out
candidates before full sets are compared.

Large groups stay cheap: equal sets count once; and in each bucket of a band, every
text is first compared with one pivot, the text that shares most buckets. Only texts
that are still in different groups afterwards are compared with each other. No list of
pairs is ever written. Texts that may be linked form a neighbourhood, which is cut into
tiles, and each set moves once to every cell in which two tiles meet. There, pairs are
formed and checked, and those that are connected already are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrowtext import in_slices, mixed, text_bytes, word_hashes

SHINGLE = 5
SIMILARITY = 0.75
#: A pair at the threshold shares no band with a probability of 5 in a million.
BANDS, BAND_ROWS = 32, 4
#: One sample for each value of the leading bits of a shingle's hash.
BIN_BITS = 12
SKETCH_WORDS = 32
#: Pairs whose sketches differ by more standard deviations than this from what the
#: threshold allows are out.
DEVIATIONS = 5
#: Sketches and shingles in a tile, give or take one text.
TILE_SKETCHES, TILE_SHINGLES = 1 << 10, 1 << 18
#: Links in one partition while groups are found, give or take some.
LINKS_TOGETHER = 200_000

SAMPLES = BANDS * BAND_ROWS
_PLACES = mixed(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_FACTORS = mixed(np.arange(100, 100 + SAMPLES, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mixed(np.arange(900, 900 + SAMPLES, dtype=np.uint64))


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text with fewer than five words has its whole sequence as one shingle.
    """
    words, first = word_hashes(*text_bytes(texts))
    ends = max(len(words) - SHINGLE + 1, 0)
    whole = np.zeros(ends, np.uint64)
    for k in range(SHINGLE):
        whole += words[k : k + ends] * _PLACES[k]
    whole = mixed(whole)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            yield np.unique(whole[a : b - SHINGLE + 1])
        elif b > a:
            yield mixed((words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 2048):
        values = shingles[a : a + 2048, None] * _FACTORS + _SHIFTS
        np.minimum(least, values.min(0), out=least)
    return least


def _odd_sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The parity bitmap of the least shingle in each bin, and the number of those."""
    bins = shingles >> np.uint64(64 - BIN_BITS)
    least = shingles[np.concatenate([[True], bins[1:] != bins[:-1]])]
    bits = np.bincount((mixed(least) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64), len(least)


def _fingerprint(texts: pa.Array) -> pa.Array:
    """Size, digest, band keys and odd sketch of each text's shingle set."""
    n = len(texts)
    sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
    samples = np.zeros((n, SAMPLES), np.uint64)
    sketches, folded = np.zeros((n, SKETCH_WORDS), np.uint64), np.zeros(n, np.int64)
    for i, shingles in enumerate(shingle_sets(texts)):
        if len(shingles):
            sizes[i] = len(shingles)
            digests[i] = shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(shingles))
            samples[i] = _samples(shingles)
            sketches[i], folded[i] = _odd_sketch(shingles)
    rows = mixed(samples + np.arange(SAMPLES, dtype=np.uint64))
    bands = mixed((rows.reshape(n, BANDS, BAND_ROWS) * _PLACES[:BAND_ROWS]).sum(2, dtype=np.uint64))

    def lists(values: np.ndarray) -> pa.Array:
        width = values.shape[1]
        return pa.ListArray.from_arrays(
            pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)), pa.array(values.view(np.int64).ravel())
        )

    return pa.StructArray.from_arrays(
        [pa.array(sizes), lists(digests), lists(bands), lists(sketches), pa.array(folded)],
        ["n_shingles", "digest", "bands", "bits", "folded"],
    )


def _packed_set(texts: pa.Array) -> pa.Array:
    return pa.array([shingles.tobytes() for shingles in shingle_sets(texts)], pa.binary())


def may_link(sizes: np.ndarray, folded: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether pairs of sketches can belong to linked texts.

    ``sizes`` and ``folded`` are sums over both: of shingles, and of samples in the
    sketches. ``apart`` counts the bits in which the sketches differ.
    """
    bins, width = float(1 << BIN_BITS), 64.0 * SKETCH_WORDS
    # At the threshold the union has so many shingles, so many bins in use, and so
    # many samples that are in one set alone.
    union = sizes / (1 + SIMILARITY)
    unused = np.exp(-union / bins)
    used = bins * (1 - unused)
    alone = np.maximum(folded - 2 * SIMILARITY * used, 0)
    # Noise comes from how many bins are in use, from drawing one sample for each, and
    # from folding samples onto each other.
    filled = (2 * SIMILARITY) ** 2 * bins * unused * np.maximum(1 - (1 + union / bins) * unused, 0)
    drawn = 4 * SIMILARITY * (1 - SIMILARITY) * used * np.maximum(1 - used / union, 0)
    folding = np.maximum(width / 4 * np.expm1(4 * alone / width) - alone, 0)
    most = alone + DEVIATIONS * np.sqrt(filled + drawn + folding) + 1
    return apart <= width / 2 * (1 - np.exp(-2 * most / width))


class Sketches:
    """The sketches of some texts, by columns."""

    def __init__(self, sizes: np.ndarray, folded: np.ndarray, bits: np.ndarray):
        self.sizes, self.folded, self.bits = sizes, folded, bits.view(np.uint64).reshape(-1, SKETCH_WORDS)

    def __getitem__(self, rows) -> Sketches:
        return Sketches(self.sizes[rows], self.folded[rows], self.bits[rows])

    def close_to(self, other: Sketches) -> np.ndarray:
        """Which texts (rows) may be linked with which of the others (columns)."""
        apart = np.bitwise_count(self.bits[:, None] ^ other.bits).sum(2, dtype=np.int64)
        return may_link(self.sizes[:, None] + other.sizes, self.folded[:, None] + other.folded, apart)


class Groups:
    """Which of the numbers below ``n`` have been joined."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def top(self, one: int) -> int:
        while self.above[one] != one:
            self.above[one] = one = self.above[self.above[one]]
        return one

    def join(self, one: int, other: int) -> bool:
        """Join two groups; whether they were apart."""
        low, high = sorted((self.top(one), self.top(other)))
        self.above[high] = low
        return low != high


def _pair_fits(pairs: pa.Table) -> pa.Array:
    flat = lambda name: pairs[name].combine_chunks().flatten().to_numpy()
    a, b = (Sketches(pairs[f"size_{x}"].to_numpy(), pairs[f"folded_{x}"].to_numpy(), flat(f"bits_{x}")) for x in "ab")
    return may_link(a.sizes + b.sizes, a.folded + b.folded, np.bitwise_count(a.bits ^ b.bits).sum(1, dtype=np.int64))


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, size_a, size_b) whose sketches may belong to linked texts."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.filter(pa.array(_pair_fits(table))).select(["a", "b", "size_a", "size_b"]).to_batches()


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, given in a row; the first ``keys`` columns name the group."""
    held, last = [], None
    for batch in batches:
        names = [batch.column(k).to_numpy() for k in range(keys)]
        changes = np.flatnonzero(np.any([name[1:] != name[:-1] for name in names], 0)) + 1
        for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
            if end > start:
                key = tuple(name[start] for name in names)
                if held and key != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = key
    if held:
        yield pa.Table.from_batches(held)


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a cell that are to meet each other: those of its two tiles, or all of one."""
    tile = cell["tile"].to_numpy()
    row, column = cell["row"][0].as_py(), cell["column"][0].as_py()
    return np.flatnonzero(tile == row), np.flatnonzero(tile == column)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in a bucket that may be linked with another group's, with the least group around them."""
    for cell in _runs(batches, 3):
        ids, (roots, group) = cell["id"].to_numpy(), np.unique(cell["root"].to_numpy(), return_inverse=True)
        sketches = Sketches(cell["size"].to_numpy(), cell["folded"].to_numpy(), cell["bits"].combine_chunks().flatten().to_numpy())
        rows, columns = _sides(cell)
        near, groups = np.zeros(len(ids), bool), Groups(len(roots))
        for a in range(0, len(rows), 64):
            some = rows[a : a + 64]
            close = sketches[some].close_to(sketches[columns]) & (group[some][:, None] != group[columns])
            x, y = np.nonzero(close)
            near[some[x]] = near[columns[y]] = True
            for pair in np.unique(group[some[x]] * len(roots) + group[columns[y]]).tolist():
                groups.join(*divmod(pair, len(roots)))
        if near.any():
            least = np.array([groups.top(g) for g in range(len(roots))])
            yield pa.RecordBatch.from_arrays([pa.array(v[near]) for v in (ids, roots[group], roots[least[group]])], names=["id", "root", "least"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the groups that meet in a cell; each joins two that were apart."""
    for cell in _runs(batches, 3):
        ids, (roots, group) = cell["id"].to_numpy(), np.unique(cell["root"].to_numpy(), return_inverse=True)
        sets = [np.frombuffer(one.as_buffer(), np.uint64) for one in cell["set"]]
        sizes = np.array([len(one) for one in sets])
        folded = [_odd_sketch(one) for one in sets]
        sketches = Sketches(sizes, np.array([n for _, n in folded]), np.concatenate([bits for bits, _ in folded]))
        rows, columns = _sides(cell)
        groups, links = Groups(len(roots)), []
        for a in rows.tolist():
            close = sketches[[a]].close_to(sketches[columns])[0] & (group[columns] != group[a])
            own = sets[a]
            for b in columns[close].tolist():
                if groups.top(group[a]) != groups.top(group[b]):
                    common = np.count_nonzero(own[np.minimum(np.searchsorted(own, sets[b]), len(own) - 1)] == sets[b])
                    if common >= SIMILARITY * (len(own) + sizes[b] - common):
                        groups.join(group[a], group[b])
                        links.append((ids[a], ids[b]))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])


def fingerprint(text: Column | str) -> Column:
    kind = "n_shingles long, digest array<long>, bands array<long>, bits array<long>, folded long"
    
    @F.arrow_udf(kind)
    def fingerprints(texts: pa.Array) -> pa.Array:
        return in_slices(_fingerprint, texts)

    return fingerprints(text)


def shingle_set(text: Column | str) -> Column:
    """A text's sorted distinct shingles, packed."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return in_slices(_packed_set, texts)

    return packed(text)


def _cells(rows: Column, columns: Column) -> Column:
    """The cells (row, column) that a ``tile`` belongs to: each of the first ``rows`` tiles meets all others."""
    tile = F.col("tile")
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    below = F.transform(F.sequence(F.lit(0).cast("long"), F.least(tile, rows - 1)), lambda row: cell(row, tile))
    beside = F.transform(F.sequence(tile + 1, columns - 1), lambda column: cell(tile, column))
    return F.inline(F.when((tile < rows) & (tile + 1 < columns), F.concat(below, beside)).otherwise(below))


def _tile(tiles: Column) -> Column:
    return F.pmod(F.xxhash64("id"), tiles)


def _in_cells(rows: DataFrame, *key: str) -> DataFrame:
    return rows.repartition(*key, "row", "column").sortWithinPartitions(*key, "row", "column")


def linked(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join all groups of a neighbourhood that are similar enough.

    ``texts`` has (hood, id, root, size, inner): texts with their set's size, the
    neighbourhood that they are in and the group that they belong to. Inner ones needn't
    meet each other. ``docs`` has (id, text); the sets of the texts concerned are built anew.
    """
    volume = lambda inner: F.ceil(F.sum(F.when(F.col("inner") == inner, F.col("size"))) / TILE_SHINGLES)
    tiles = texts.groupBy("hood").agg(volume(False).alias("outer_tiles"), F.coalesce(volume(True), F.lit(0)).alias("inner_tiles"))
    outer, inner = F.col("outer_tiles"), F.col("inner_tiles")
    placed = (
        texts.join(tiles, "hood")
        .withColumn("tile", F.when(F.col("inner"), outer + _tile(F.greatest(inner, F.lit(1)))).otherwise(_tile(outer)))
        .select("hood", "id", "root", "tile", _cells(outer, outer + inner))
    )
    sets = docs.join(texts.select("id").distinct(), "id", "left_semi").select("id", shingle_set("text").alias("set"))
    met = placed.join(sets, "id").select("hood", "row", "column", "tile", "id", "root", "set")
    return _in_cells(met, "hood").mapInArrow(_links, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in the links (a, b); the root is its group's least id.

    Each round hangs larger neighbours, then smaller ones, on the least neighbour
    of a node. The links shrink to one star per group in a few rounds. They are kept
    in as few partitions as their number needs; in one, a round moves nothing.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    partitions = stars.count() // LINKS_TOGETHER + 1
    stars, before = stars.coalesce(partitions), None
    while True:
        both = stars.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = smaller.where("a != b").distinct().coalesce(partitions).checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the least id of the row's group, and ``kept`` marks the
    document of that id. Text that is null or has no words has an empty set and is
    linked with nothing. Rows without an id are kept without a group. Rows that
    share an id are one document, linked with whatever is close to any of them.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = docs.select("id", fingerprint("text").alias("p")).select("id", "p.*").checkpoint()
    classes = (
        prints.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min(F.struct("id", "bands", "bits", "folded")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", "first.id", "first.bands", F.struct("n_shingles", "first.folded", "first.bits").alias("sketch"))
        .checkpoint()
    )
    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = members.join(shared, "bucket").checkpoint()
    sketches = classes.select("id", "sketch.*").toDF("id", "size", "folded", "bits")

    central = members.groupBy("id").agg(F.sum("members").alias("weight"))
    pivots = (
        members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("p"))
    )
    compared = (
        members.join(pivots, "bucket")
        .select(F.col("id").alias("a"), (-F.col("p.minus_id")).alias("b"))
        .where("a != b")
        .distinct()
        .join(sketches.toDF("a", "size_a", "folded_a", "bits_a"), "a")
        .join(sketches.toDF("b", "size_b", "folded_b", "bits_b"), "b")
        .mapInArrow(_close_pairs, "a long, b long, size_a long, size_b long")
        .checkpoint()
    )
    around = compared.select(F.col("b").alias("hood"), F.col("a").alias("id"), F.col("size_a").alias("size"), F.lit(True).alias("inner"))
    around = around.union(compared.select("b", "b", "size_b", F.lit(False)).distinct()).withColumn("root", F.col("id"))
    links = linked(around, docs).checkpoint()
    roots = components(links)

    apart = members.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    undecided = (
        apart.groupBy("bucket")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / TILE_SKETCHES).alias("tiles"))
        .where("low < high")
        .select("bucket", "tiles")
    )
    met = (
        apart.join(undecided, "bucket")
        .withColumn("tile", _tile(F.col("tiles")))
        .select("bucket", "id", "root", "tile", _cells(F.col("tiles"), F.col("tiles")))
        .join(sketches, "id")
        .select("bucket", "row", "column", "tile", "id", "root", "size", "folded", "bits")
    )
    near = _in_cells(met, "bucket").mapInArrow(_neighbours, "id long, root long, least long").distinct().checkpoint()
    hoods = components(near.select(F.col("root").alias("a"), F.col("least").alias("b")).distinct()).toDF("root", "hood")
    texts = (
        near.select("id", "root").distinct()
        .join(hoods, "root", "left")
        .join(sketches.select("id", "size"), "id")
        .select(F.coalesce("hood", "root").alias("hood"), "id", "root", "size")
        .checkpoint()
    )
    # Texts of a neighbourhood's largest group needn't meet each other.
    weights = texts.groupBy("hood", "root").agg(F.sum("size").alias("weight"))
    largest = weights.groupBy("hood").agg(F.max_by("root", F.struct("weight", "root")).alias("largest"))
    texts = texts.join(largest, "hood").withColumn("inner", F.col("root") == F.col("largest"))
    roots = components(links.union(linked(texts, docs)))

    copies = classes.where("copies > 1").select("digest", F.col("id").alias("first_id"))
    return (
        prints.select("id", "n_shingles", "digest")
        .join(copies, "digest", "left")
        .withColumn("first_id", F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "id")).otherwise(F.col("id")))
        .join(roots.toDF("first_id", "root"), "first_id", "left")
        .select("id", "n_shingles", F.coalesce("root", "first_id").alias("component_id"))
        .select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).alias("kept"))
    )
