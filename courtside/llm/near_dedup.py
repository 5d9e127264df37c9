"""Near-duplicate documents by MinHash and a multi-index Hamming join.

A document's set of word shingles gets a signature of 16-bit minimum hashes. The
share of places in which two signatures agree estimates the sets' Jaccard
similarity. Signatures are cut into chunks. If two of them differ in fewer than
twice as many places as there are chunks, then some chunk differs in one place at
most (pigeonhole); so each chunk is indexed once for every place it may have
wrong, and equal keys bring together all pairs within that distance.

Candidates must pass a parity sketch, which proves most pairs below the threshold
to be so without a look at the texts; the rest are confirmed on the full sets. A
key that many documents share does not give all their pairs: its members first
meet one leader. Where they still lie in different components, they are compared
in blocks, and a block returns only the most similar pairs of each two components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.word_hashes import WordHashes, scramble, utf8, window_hashes
from courtside.session import materialize

CHUNKS, CHUNK_PLACES = 8, 5
PLACES = CHUNKS * CHUNK_PLACES
BLOCK = 1000  # members of a key on either side of one comparison in blocks
MORE_PAIRS = 32  # growth of the pairs that a block may return for each two components
GROUP = 128  # texts compared with one leader in one group
MULTIPLIERS = scramble(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z lower-cased;
    the whole sequence is the one shingle of a shorter text."""
    words = hashes.of(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> bytes:
    """One 16-bit value per place, from the shingle that hashes lowest there."""
    lowest = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 50_000):
        part = shingles[None, start:start + 50_000] * MULTIPLIERS[:, None]
        lowest = np.minimum(lowest, part.min(axis=1))
    return (scramble(lowest) >> np.uint64(48)).astype(np.uint16).tobytes()


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bits that flip with each shingle that hashes to them, at least two bits a
    shingle. Where two sketches differ, the sets do; so the number of differing
    bits is never above the number of shingles that only one set holds."""
    bits = 64 << max(0, (len(shingles) - 1) // 32).bit_length()
    flips = np.bincount((scramble(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, ids, places, sketches = [], [], [], []
            for text in utf8(batch.column(2)):
                shingles = shingle_set(text, size, hashes)
                counts.append(len(shingles))
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                places.append(signature(shingles) if len(shingles) else None)
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(places, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_id", "signature", "sketch"])
    return run


def unpacked(signatures: pa.Array) -> np.ndarray:
    """Signatures as rows of places."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, PLACES)


def index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk and each place left out of it, a key of the other places."""
    for batch in batches:
        if not len(batch):
            continue
        places = unpacked(batch.column(1)).astype(np.uint64)
        keys = []
        for chunk in range(CHUNKS):
            own = places[:, chunk * CHUNK_PLACES:(chunk + 1) * CHUNK_PLACES]
            for left_out in range(CHUNK_PLACES):
                key = np.full(len(own), chunk * CHUNK_PLACES + left_out, np.uint64)
                for place in range(CHUNK_PLACES):
                    if place != left_out:
                        key = (key << np.uint64(16)) | own[:, place]
                keys.append(scramble(key).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.tile(batch.column(0).to_numpy(), len(keys)))], ["key", "node"])


def links_to_leader(size: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares a group's texts with its leader's, on their full shingle sets."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        hashes, sets = WordHashes(), {}
        for node, text in zip(group["node"], group["text"]):
            if node not in sets:
                sets[node] = shingle_set(text.encode(), size, hashes)
        leader = group["leader"].iloc[0]
        first, found = sets[leader], []
        for node, other in sets.items():
            common = len(np.intersect1d(first, other, assume_unique=True))
            if node != leader and 100 * common >= percent * (len(first) + len(other) - common):
                found.append(node)
        return pd.DataFrame({"a": np.full(len(found), leader, np.int64), "b": np.array(found, np.int64)})
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` (smallest
    id that can be reached over links) and ``kept`` (that id is the row's own).

    Two documents are linked if the intersection of their sets of
    ``shingle_words``-word shingles is at least ``percent`` of the union. Texts
    that are null or without words have no shingles and no links. Rows without
    an id take part and are kept only where the whole component has none. Rows
    that repeat an id are judged each by its own text.
    """
    text_key = F.xxhash64(F.col(text_col))
    signed = materialize(
        docs.select(F.col(id_col).alias("doc_id"), text_key.alias("text_key"), F.col(text_col).alias("text"))
        .mapInArrow(signatures(shingle_words),
                    f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_key long, n_shingles long, set_id binary, signature binary, sketch binary"),
        "signatures")
    # Documents with equal sets are one node. The ids are stored and so stay the same.
    nodes = materialize(
        signed.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("smallest"), F.min_by("text_key", F.struct("doc_id", "text_key")).alias("text_key"),
             F.min_by("doc_id", F.struct("doc_id", "text_key")).alias("text_of"), F.first("signature").alias("signature"),
             F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "similarity-nodes")
    keys = materialize(nodes.select("node", "signature").mapInArrow(index_keys, "key long, node long"), "index-keys")
    shared = materialize(keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                         .where("first < last").select(F.col("key").alias("shared"), "first"), "shared-keys")
    members = materialize(keys.join(shared, keys["key"] == shared["shared"]).where("node != first")
                          .select("key", "node", "first"), "key-members")

    # Only documents that share a key can be compared. Their texts are stored once,
    # so that later rounds don't read and shuffle the whole corpus again.
    compared = members.select("node").unionAll(shared.select("first")).distinct()
    own = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("own_key"))
    texts = materialize(
        nodes.join(compared, "node", "left_semi").select("node", "text_of", "text_key")
        .join(own, F.col("text_key").eqNullSafe(F.col("own_key")) & F.col("text_of").eqNullSafe(F.col("doc_id")))
        .select("node", "text"), "compared-texts")

    pairs = members.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    tested = materialize(possible_pairs(pairs, nodes, percent), "possible-pairs")
    links = confirmed(tested, texts, shingle_words, percent)
    components = connected_components(links)
    most = 1
    while True:
        members = open_members(members, components)
        if members.isEmpty():
            break
        found = materialize(pairs_between_components(members, nodes, percent, most), "component-pairs")
        more = materialize(found.select("a", "b").distinct().join(tested, ["a", "b"], "left_anti"), "possible-pairs")
        if not more.isEmpty():
            tested = tested.unionAll(more)
            links = links.unionAll(confirmed(more, texts, shingle_words, percent))
            components = connected_components(links)
        # All possible pairs of the key's other components have been compared.
        unfinished = found.where("cut").select("key", F.explode(F.array("one", "other")).alias("component")).distinct()
        members, most = members.join(unfinished, ["key", "component"], "left_semi"), most * MORE_PAIRS

    joined = components.join(nodes.select("node", "set_id", "smallest"), "node")
    lowest = materialize(joined.groupBy("component").agg(F.min("smallest").alias("lowest")), "component-ids")
    named = materialize(joined.join(lowest.withColumnRenamed("component", "of"), F.col("component") == F.col("of"))
                        .select("set_id", "lowest")
                        .unionAll(nodes.join(components, "node", "left_anti").select("set_id", "smallest")), "set-components")
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(named.withColumnRenamed("set_id", "named"), F.col("set_id") == F.col("named"), "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members (``key``, ``node``, ``component``) of the keys that still join
    different components, with the number of blocks to deal each key over.

    A large component lies under many keys, which share most of their members. Keys
    in which the same component is the largest become one, so that two members meet
    once, unless the keys hold fewer pairs on their own. No pair of a key is lost."""
    placed = materialize(members.select("key", "node").join(components, "node", "left")
                         .select("key", "node", F.coalesce("component", "node").alias("component")), "placed-members")
    split = (placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("together"))
             .groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("n"),
                                 F.bit_xor("together").alias("together"), F.max_by("component", F.struct("n", "component")).alias("largest"))
             .where("low < high").groupBy("low", "high", "n", "together", "largest").agg(F.min("key").alias("open")))
    apart = materialize(placed.join(split, placed["key"] == split["open"]).select("key", "node", "component", "largest", "n"), "split-keys")
    # Each member brings its key's size, so the sum is that of the squared sizes.
    once = apart.groupBy("largest", "node", "component").agg(F.sum("n").alias("n"))
    fewer = materialize(once.groupBy("largest").agg(F.count("*").alias("together"), F.sum("n").alias("pairs"))
                        .where(F.col("together").cast("double") * F.col("together") <= F.col("pairs")).select("largest", "together"), "joined-keys")
    return materialize(
        once.join(fewer, "largest").select(F.col("largest").alias("key"), "node", "component", F.ceil(F.col("together") / BLOCK).alias("blocks"))
        .unionAll(apart.join(fewer, "largest", "left_anti").select("key", "node", "component", F.ceil(F.col("n") / BLOCK).alias("blocks"))),
        "open-members")


def pairs_between_components(members: DataFrame, nodes: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of a key's members that lie in different components and
    may be similar enough: of each two components (``one``, ``other``), the ``most``
    likely ones that a block holds, with ``cut`` where it held more.

    A key's members are dealt over blocks, and every two blocks meet in a group of
    their own, so no group grows with the key."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (members.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("key", "node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (dealt.join(nodes.select("node", "n_shingles", "sketch"), "node")
            .groupBy("key", "low", "high").applyInArrow(likely_pairs(percent, most), "key long, one long, other long, a long, b long, cut boolean"))


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches as if made with fewer bits."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, words), axis=1)


def fewest_differences(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Differing bits of each sketch of ``one`` against each of ``other``."""
    words = min(one.shape[-1], other.shape[-1])
    return np.bitwise_count(folded(one, words)[:, None] ^ folded(other, words)[None]).sum(axis=2, dtype=np.int64)


def likely_pairs(percent: int, most: int) -> Callable[[pa.Table], pa.Table]:
    def best(found: list[np.ndarray]) -> list[np.ndarray]:
        """The first pairs of each two components; the columns are the lower and the
        higher component, the share of differences, the pair and ``cut``."""
        order = np.lexsort(found[4::-1])
        found = [column[order] for column in found]
        new = np.r_[True, (found[0][1:] != found[0][:-1]) | (found[1][1:] != found[1][:-1])]
        start, run = np.flatnonzero(new), np.cumsum(new) - 1
        found[5] = (np.logical_or.reduceat(found[5], start) | (np.bincount(run) > most))[run]
        return [column[np.arange(len(run)) - start[run] < most] for column in found]

    def compare(group: pa.Table) -> pa.Table:
        node, component, size, block = (group[c].to_numpy() for c in ("node", "component", "n_shingles", "block"))
        across = group["low"][0].as_py() != group["high"][0].as_py()
        packed = group["sketch"].to_pylist()
        width = np.array([len(x) // 8 for x in packed])
        by_width = {w: np.flatnonzero(width == w) for w in np.unique(width)}
        sketch = {w: np.frombuffer(b"".join([packed[k] for k in at]), np.uint64).reshape(-1, w) for w, at in by_width.items()}
        found = None
        for w, rows in by_width.items():
            for v, columns in by_width.items():
                if v < w:
                    continue
                step = max(1, 2_000_000 // (len(columns) * int(v)))
                for start in range(0, len(rows), step):
                    i, j = rows[start:start + step, None], columns[None]
                    differ = fewest_differences(sketch[w][start:start + step], sketch[v])
                    fits = may_be_similar(differ, size[i], size[j], percent) & (component[i] != component[j])
                    if v == w:
                        fits &= node[i] < node[j]
                    if across:
                        fits &= block[i] != block[j]
                    x, y = np.nonzero(fits)
                    if len(x):
                        i, j = i[x, 0], j[0, y]
                        new = [np.minimum(component[i], component[j]), np.maximum(component[i], component[j]),
                               differ[x, y] / (size[i] + size[j]), np.minimum(node[i], node[j]), np.maximum(node[i], node[j]),
                               np.zeros(len(x), bool)]
                        found = best(new if found is None else [np.concatenate(both) for both in zip(found, new)])
        one, other, _, a, b, cut = found or [np.empty(0, np.int64)] * 5 + [np.empty(0, bool)]
        key = np.full(len(a), group["key"][0].as_py(), np.int64)
        return pa.table({"key": key, "one": one, "other": other, "a": a, "b": b, "cut": cut})
    return compare


def may_be_similar(differ: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least so many shingles can
    have an intersection of ``percent`` of their union."""
    differ = np.maximum(differ, np.abs(size - other))
    return (100 + percent) * differ <= (100 - percent) * (size + other)


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave it open that they are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([fewest_differences(np.frombuffer(one, np.uint64)[None], np.frombuffer(other, np.uint64)[None])[0, 0]
                               for one, other in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())], np.int64)
            fits = may_be_similar(differ, batch.column(2).to_numpy(), batch.column(3).to_numpy(), percent)
            yield batch.select([0, 1]).filter(pa.array(fits))

    one = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("size_a"), F.col("sketch").alias("of_a"))
    other = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("size_b"), F.col("sketch").alias("of_b"))
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "size_a", "size_b", "of_a", "of_b")
            .mapInArrow(run, "a long, b long"))


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs that are linked when their full texts are compared.

    Each text travels once per leader it meets. A leader's texts are dealt over
    groups of about ``GROUP``, each with a copy of the leader's own.
    """
    counts = materialize(pairs.groupBy(F.col("a").alias("leader")).agg(F.count("*").alias("n")), "leaders")
    dealt = (pairs.join(counts, pairs["a"] == counts["leader"])
             .select("leader", F.col("b").alias("node"), F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / GROUP)).alias("part")))
    own = counts.select("leader", F.col("leader").alias("node"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / GROUP) - 1)).alias("part"))
    wanted = materialize(dealt.unionAll(own), "texts-to-compare")
    return materialize(
        wanted.join(texts, "node").select("leader", "part", "node", "text").groupBy("leader", "part")
        .applyInPandas(links_to_leader(shingle_words, percent), "a long, b long"), "similar-pairs")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns
    unchanged. Rows that repeat an id stay or go together if one of them is kept."""
    groups = near_duplicate_groups(docs, shingle_words, percent, id_col, text_col)
    stay = materialize(groups.where("kept").select(F.col(id_col).alias("stay_id")).distinct(), "kept-documents")
    return docs.join(stay, docs[id_col].eqNullSafe(stay["stay_id"]), "left_semi")
