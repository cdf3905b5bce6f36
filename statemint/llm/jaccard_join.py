"""Near-duplicate documents by the Jaccard similarity of their word shingles, by a join of parity sketches.

A set's parity sketch flips one bit for each of its shingles. Two sketches differ
in at most as many bits as the sets differ in shingles. A similarity of at least
`threshold` bounds that difference by the sets' sizes; so if a sketch is cut into
more chunks than the bound, two similar sets agree on whole chunks, and a join on
chunks within a band of sizes finds them. Whole sketches then rule pairs out, and
the sets themselves decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.llm.components import connected_components
from statemint.llm.fingerprints import LOWER, Fingerprints, Words, mix, text_slices
from statemint.llm.rows import chosen_once, text_id
from statemint.session import discard, materialize

# Most sets, and most shingles, that a task compares with as many others at a time.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20
# The largest set of a size class has this many times the shingles of the smallest.
CLASS_WIDTH = 3
# Sets of up to this many shingles have a chunk for each shingle.
TINY = 16


def shingle_sets(text: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text."""
    for _, _, data, offsets in text_slices(text):
        found = Words(LOWER[data], offsets)
        marks = Fingerprints(found.fingerprints())
        every = marks.every(words)
        for first, count in zip(found.first[:-1].tolist(), found.count.tolist(), strict=True):
            if count >= words:
                yield np.unique(every[first : first + count - words + 1])
            elif count:
                yield mix(marks(np.array([first]), count) + np.uint64(count))
            else:
                yield np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))


def _summaries(words: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = [], []
            for one in shingle_sets(batch["text"], words):
                names.append(int(mix(np.add.reduce(mix(one), keepdims=True) + np.uint64(len(one))).view(np.int64)[0]) if len(one) else None)
                sizes.append(len(one))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64())],
                                             ["doc_id", "text_id", "node", "size"])
    return summarise


def _sets(words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["node"], _lists(list(shingle_sets(batch["text"], words)))], ["node", "shingles"])
    return find


def most_apart(size: float, other: float, threshold: float) -> float:
    """The most shingles that only one of two sets of these sizes has, if they are at least `threshold` similar."""
    return (1 - threshold) / (1 + threshold) * (size + other) + 1e-6


def size_class(size: int) -> int:
    return math.floor(math.log(size) / math.log(CLASS_WIDTH) + 1e-9)


def chunk_keys(shingles: np.ndarray, band: int, threshold: float) -> tuple[np.ndarray, int]:
    """Names of chunks of a set's parity sketch, and how many of them no similar set needs.

    Sketches of one size class are cut alike. A chunk has so many bits that shingles
    hardly ever share one; it is kept as the combined hash of its odd bits. Sets that
    differ in d shingles agree on all chunks but d. So of n chunks, any n - d - 1 may be
    left out: a similar set still shares one of the rest, if both leave out those that
    come first in one order. Half of them, the emptiest, are left out here; the other
    half are for the caller to choose.
    """
    largest = CLASS_WIDTH ** (band + 1)
    count = 1 << 31 if largest <= TINY else math.ceil(most_apart(largest, largest, threshold) * 1.5) + 64
    spread = mix(shingles + np.uint64(1))
    chunk = ((spread >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(chunk)
    chunk = chunk[order]
    new = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
    bits = np.bitwise_xor.reduceat(mix(spread[order]), new)
    keys = mix(bits + chunk[new].astype(np.uint64) * np.uint64(1 << 20) + np.uint64(band))
    spare = len(keys) - math.floor(most_apart(len(shingles), min(len(shingles) / threshold, largest), threshold)) - 1
    spare = max(spare, 0)
    fullest = np.lexsort((keys, -np.diff(np.r_[new, len(chunk)])))[: len(keys) - spare // 2]
    # The last bit tells a set's two size classes apart.
    return keys[fullest] & ~np.uint64(1) | np.uint64(band & 1), spare - spare // 2


def _chunks(words: int, threshold: float):
    """Each set's chunk names for its own size class, and for the next if that holds similar sets."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, one in zip(batch["node"].to_pylist(), shingle_sets(batch["text"], words), strict=True):
                bands = {size_class(len(one)), size_class(math.floor(len(one) / threshold + 1e-9))}
                found = [chunk_keys(one, band, threshold) for band in bands]
                keys = np.concatenate([keys for keys, _ in found]).view(np.int64)
                spare = np.repeat(np.array([spare for _, spare in found], np.int32), [len(keys) for keys, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), node)), pa.array(spare)], ["chunk", "node", "spare"])
    return cut


def _hubs(chunks: DataFrame) -> DataFrame:
    """(node, hub, n): the sets that share n of their rarest chunks' names with others, each beside the first set of that name.

    Similar sets have a hub in common. Names that only one set has are counted, not
    kept; a set with too few shared ones has no similar set at all.
    """
    shared = materialize(chunks.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("chunk"))).where("n > 1"))
    commonest = Window.partitionBy("node", F.col("chunk").bitwiseAND(1)).orderBy(F.desc("n"), "chunk")
    rare = materialize(shared.withColumn("place", F.row_number().over(commonest)).where("place > spare").select("chunk", "node"))
    discard(shared)
    first = rare.groupBy("chunk").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("chunk", "hub")
    near = materialize(rare.join(first, "chunk").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n")))
    discard(rare)
    return near


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets are at least `threshold` similar."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= round(100 * threshold) * (F.size("of_a") + F.size("of_b") - both)).select(*pairs.columns))


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity sketches of one width for all sets, as rows of words: four bits or more for each shingle of a middling set."""
    width = 1 << max(6, math.ceil(math.log2(4 * max(np.median([len(one) for one in sets]), 1))))
    rows = [np.packbits(np.bincount((mix(one) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1 == 1) for one in sets]
    return np.stack(rows).view(np.uint64)


def _root(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while not np.array_equal(at, up := parent[at]):
        at = up
    return at


def _links(threshold: float):
    """Links that join the components within two blocks of sets: fewer than there are components.

    Sketches rule pairs out and put the closest ones first; the sets decide. Pairs
    that earlier links have joined already are passed over.
    """
    percent = round(100 * threshold)

    def find(table: pa.Table) -> pa.Table:
        side, size = table["side"].to_numpy(), table["size"].to_numpy()
        component, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        sets = [one.values.to_numpy() for one in table["shingles"]]
        sketches = _sketches([one.view(np.uint64) for one in sets])
        order = np.argsort(size, kind="stable")
        right = order[side[order] != 0]
        pairs = []
        for i in np.flatnonzero(side != 1):
            # Within one block the larger set looks for the smaller; another block's sets are met only here, so larger ones count too.
            most = size[i] if side[i] == 2 else math.floor(size[i] / threshold + 1e-9)
            low, high = np.searchsorted(size[right], (math.ceil(threshold * size[i] - 1e-9), most + 1))
            near = right[low:high]
            near = near[group[near] != group[i]]
            apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            close = apart <= most_apart(size[near], size[i], threshold)
            pairs.append(np.stack((np.full(np.count_nonzero(close), i), near[close], 1000 * apart[close] // (size[near][close] + size[i]))))
        a, b, apart = np.concatenate([np.zeros((3, 0), np.int64), *pairs], axis=1)
        order = np.argsort(apart, kind="stable")
        a, b = a[order], b[order]
        parent, links = np.arange(len(component)), []
        while len(a):
            separate = _root(parent, group[a]) != _root(parent, group[b])
            a, b = a[separate], b[separate]
            for i, j in zip(a[:BLOCK].tolist(), b[:BLOCK].tolist(), strict=True):
                x, y = _root(parent, group[[i, j]])
                if x != y:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both):
                        parent[max(x, y)] = min(x, y)
                        links.append((component[x], component[y]))
            a, b = a[BLOCK:], b[BLOCK:]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return find


def _open_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between the components that meet at a hub, found in blocks of its sets.

    Sets of a large hub's main component need no comparison with each other, so
    they get blocks of their own, which meet only those of the rest.
    """
    counts = members.join(sets.select("node", F.size("shingles").alias("size")), "node").groupBy("hub", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    hubs = counts.groupBy("hub").agg(F.count(F.lit(1)).alias("components"), F.max(F.struct("n", "component", "shingles")).alias("main"),
                                     F.sum("n").alias("n"), F.sum("shingles").alias("shingles")).where("components > 1")

    def blocks(n: Column, shingles: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")

    rest = blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles"))
    single = blocks(F.col("n"), F.col("shingles")) == 1
    hubs = hubs.select("hub", F.when(~single, F.col("main.component")).alias("main"), F.when(single, 1).otherwise(rest).alias("rest"),
                       F.when(single, 0).otherwise(blocks(F.col("main.n"), F.col("main.shingles"))).alias("mains"))
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    spread = F.xxhash64("node")
    placed = members.join(hubs, "hub").select(
        "hub", "node", "component",
        F.when(in_main, F.col("rest") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "rest")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("mains")) - 1)).alias("other"))
    # Each two blocks meet once: as side 0 and 1, or 2 for a block with itself.
    met = placed.select("hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "component",
                        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"))
    return (met.join(sets, "node").withColumn("size", F.size("shingles").cast("long")).groupBy("hub", "i", "j")
            .applyInArrow(_links(threshold), "a long, b long").distinct())


def _grouped(rows: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Adds each row's `component`: its node, renamed by one merge of groups after the other."""
    rows = rows.withColumn("component", F.col("node"))
    for merge in merges:
        merge = merge.select(F.col("node").alias("component"), F.col("component").alias("_merged"))
        rows = rows.join(merge, "component", "left").withColumn("component", F.coalesce("_merged", "component")).drop("_merged")
    return rows


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: float = 0.75) -> DataFrame:
    """Each document's number of distinct shingles and its group of near duplicates.

    Texts are lower-cased in A-Z and cut into words at ASCII white space. The set
    of a text holds its distinct shingles of `words` words, or all its words as
    one if there are fewer. Documents link at a similarity of at least
    `threshold`; a group is all that links connect, named by its smallest doc_id.
    Returns doc_id, n_shingles and component_id, one row for each input row.
    Null, empty and blank texts have no shingles and stay alone. A null doc_id
    joins groups but never names one. Other columns are ignored.

    Equal sets are handled as one. Sets with a rare chunk in common meet at a hub,
    the first set with that chunk. Each set is compared with its closest hub first;
    hubs whose sets are not all connected by then are compared in full, in blocks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", text_id().alias("text_id"), text.alias("text"))
    summaries = materialize(rows.mapInArrow(_summaries(words), f"doc_id {kind}, text_id long, node long, size long"))
    firsts = summaries.where("size > 0").groupBy("node").agg(F.min("text_id").alias("text_id"))
    texts = rows.select("text_id", "text").join(firsts, "text_id").dropDuplicates(["text_id"]).select("node", "text")
    near_hub = _hubs(texts.mapInArrow(_chunks(words, threshold), "chunk long, node long, spare int"))
    found = firsts.join(near_hub.select("node").distinct(), "node")
    texts = rows.select("text_id", "text").join(found, "text_id").dropDuplicates(["text_id"]).select("node", "text")
    sets = materialize(texts.mapInArrow(_sets(words), "node long, shingles array<long>"))

    best = near_hub.where("node != hub").groupBy("node").agg(F.max(F.struct("n", "hub")).alias("best"))
    links = materialize(_similar(best.select(F.col("node").alias("a"), F.col("best.hub").alias("b")), sets, threshold))
    merges = [connected_components(links)]
    more = materialize(_open_links(materialize(_grouped(near_hub.select("node", "hub"), merges)), sets, threshold))
    merges.append(connected_components(more))
    discard(sets, near_hub, links, more)

    named = _grouped(summaries.select("doc_id", "text_id", "size", "node"), merges)
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_id")


def first_of_groups(docs: DataFrame, words: int = 5, threshold: float = 0.75) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, once, with all its columns.

    Documents without a doc_id stay, equal ones once.
    """
    groups = near_duplicate_groups(docs, words, threshold).where("doc_id is null or doc_id = component_id")
    texts = groups.groupBy("doc_id", "text_id").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("doc_id").orderBy("text_id")
    named = texts.where("doc_id is not null").withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")
    return chosen_once(docs, named.unionByName(texts.where("doc_id is null")))
