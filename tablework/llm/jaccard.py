"""Exact Jaccard join of documents on their word shingles, with groups of linked documents.

Two shingle sets that are similar enough must share a shingle among the first few of each, whatever global order
the shingles are put in. Three orders are used: by frequency over all documents, rarest first; and by hash value,
up and down. The first finds candidates; where two sets are compared as a pair, the other two are looked at before all
shingles are counted.

Equal sets are one node from the start. Nodes that share a shingle gather around one of them, the hub, the smallest
set. Outlines, small histograms of each set, then rule out most pairs around a hub without reading a text. Where few
nodes are left, they are compared pair by pair. Where many are left, every node is first compared with one of them;
what is still apart then is compared in blocks, and only links that join two groups leave a block. A group of
thousands of near copies is thus never written out as pairs, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.components import connected_components
from tablework.llm.common import mix, text_rows, word_hashes, written

#: Shingles whose frequency orders them; all others count as rare, in hash order. Any order gives the same result.
FREQUENT = 100_000
#: Nodes left around a hub up to which all likely pairs are compared.
FEW = 12
#: Nodes around a hub up to which their outlines are compared first.
MANY = 1000
#: Shingles and nodes in a block of nodes that are compared with one another.
BLOCK, MEMBERS = 250_000, 1500
#: Bits of the table that tells which texts are still needed. Others that share a bit with a needed one are dropped later.
NEEDED_BITS = 24
#: Characters of text behind one shard of an index, and texts taken apart at once.
SHARD, SLICE = 12_000_000, 2000
#: Shingles of neighbouring texts that are counted together to find the frequent ones.
COUNTED = 8_000_000
_ODD = np.random.default_rng(2).integers(1 << 62, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, size: int) -> np.ndarray:
    """The distinct shingles of a text as ascending hashes. Fewer words than ``size`` are one shingle."""
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    n = min(size, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for at in range(n):
        mixed += words[at:len(words) - n + 1 + at] * _ODD[at]
    return np.unique(mix(mixed))


def _needed(size: int, other: int, percent: int) -> int:
    """The least intersection of two sets of these sizes that are similar enough."""
    return -(-percent * (size + other) // (100 + percent))


def _outline(found: np.ndarray) -> bytes:
    """How many shingles fall into each of about half as many hash ranges, 4096 at most."""
    places = 1 << min(12, max(6, (len(found) // 2).bit_length()))
    counts = np.bincount((found >> np.uint64(40)).astype(np.int64) % places, minlength=places)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _likely(sizes: np.ndarray, outlines: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose outlines leave room for the needed intersection.

    Two sets have at most the sum of the smaller counts in common. A count of 255 may stand for more, so sets with one
    are never ruled out by it.
    """
    places = np.array([len(o) for o in outlines])
    left, right = [], []
    for width in np.unique(places):
        own = np.flatnonzero(places == width)
        both = np.concatenate([own, np.flatnonzero(places > width)])
        if len(both) < 2:
            continue
        counts = np.stack([np.frombuffer(outlines[i], np.uint8).reshape(-1, width).sum(0, dtype=np.int32) for i in both])
        counts[[b"\xff" in outlines[i] for i in both]] = 1 << 30
        for at, i in enumerate(own):
            others = both[at + 1:]
            common = np.minimum(counts[at], counts[at + 1:]).sum(1, dtype=np.int64)
            fit = others[common * (100 + percent) >= percent * (sizes[i] + sizes[others])]
            left.append(np.full(len(fit), i))
            right.append(fit)
    return tuple(np.concatenate(side) if side else np.zeros(0, np.int64) for side in (left, right))


def _first(found: np.ndarray, n: int, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``n`` first shingles in the order by frequency, then hash."""
    at = np.searchsorted(frequent, found)
    at[at == len(frequent)] = 0
    often = np.where(frequent[at] == found, counts[at], 0) if len(frequent) else np.zeros(len(found), int)
    rare = found[often == 0][:n]
    return rare if len(rare) >= n else found[np.lexsort((found, often))[:n]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``SLICE`` rows, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _frequent_shingles(docs: DataFrame, size: int) -> Broadcast:
    """The shingles that stand in most documents, with their counts. Texts are counted together up to ``COUNTED``
    shingles, and those held at least four times are reported; the table is bounded by ``FREQUENT``."""

    def often(parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate([np.zeros(0, np.uint64), *parts])
        parts.clear()
        # sorted in place, a shingle held four times equals the one three places on: no second copy of all is needed
        found.sort()
        held = np.unique(found[3:][found[3:] == found[:-3]])
        n = np.searchsorted(found, held, "right") - np.searchsorted(found, held)
        return pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size_of_parts = [], 0
        for batch in _slices(batches):
            parts.append(np.concatenate([np.zeros(0, np.uint64), *(shingles(t.as_py(), size) for t in batch.column(0))]))
            size_of_parts += len(parts[-1])
            if size_of_parts >= COUNTED:
                yield often(parts)
                size_of_parts = 0
        yield often(parts)

    rows = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    keys = rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return docs.sparkSession.sparkContext.broadcast((keys[order], rows["n"].to_numpy(dtype=np.int64)[order]))


def _nodes(docs: DataFrame, size: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Per document: number of shingles, the hash of the whole set (``node``), its rank as a hub, its first shingles, its outline."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = frequent.value
        for batch in _slices(batches):
            rows = []
            for doc_id, text, text_hash in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingles(text, size)
                n = len(found)
                node = int(mix(np.array([np.bitwise_xor.reduce(mix(found + _ODD[15])) + np.uint64(n)]))[0]) if n else 0
                known = int((keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found).sum()) if len(keys) else 0
                first = _first(found, n - -(-percent * n // 100) + 1, keys, counts) if n else found
                rows.append((doc_id, text_hash, n, node - (1 << 64) * (node >> 63), (n << 24) - known, first.tobytes(), _outline(found)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "text_hash", "n", "node", "rank", "first", "outline"]
    types = [*[pa.int64()] * 5, pa.binary(), pa.binary()]
    return docs.select("doc_id", "text", "text_hash").mapInArrow(
        describe, "doc_id long, text_hash long, n long, node long, rank long, first binary, outline binary")


def _stars(nodes: DataFrame, frequent: Broadcast, shards: int) -> DataFrame:
    """Pairs (hub, node) of nodes that share one of their first shingles; the hub has the smallest rank.

    Shingles travel packed by shard. Frequent ones, which could gather in one task, go as plain rows instead. Each kind
    is taken from the nodes in one Python step, so that no task keeps two Python processes with their batches.
    """

    def taken(batches: Iterator[pa.RecordBatch], often: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """token, node and rank for each first shingle that is frequent, or for each that is not."""
        keys = frequent.value[0]
        for batch in _slices(batches):
            first = [np.frombuffer(b, np.int64) for b in batch.column("first").to_pylist()]
            lengths = [len(f) for f in first]
            token = np.concatenate(first) if first else np.zeros(0, np.int64)
            known = np.zeros(len(token), bool)
            if len(keys):
                found = token.view(np.uint64)
                known = keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found
            node, rank = (np.repeat(batch.column(c).to_numpy(), lengths) for c in ("node", "rank"))
            yield tuple(column[known == often] for column in (token, node, rank))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token, node, rank in taken(batches, False):
            shard = (token.view(np.uint64) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=shards))
            packed = [(int(shard[own[0]]), token[own].tobytes(), node[own].tobytes(), rank[own].tobytes())
                      for own in (order[a:b] for a, b in zip(edges, edges[1:]))]
            columns = list(zip(*packed)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))],
                                             ["shard", "token", "node", "rank"])

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in taken(batches, True):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "rank"])

    def join(rows: pa.Table) -> pa.Table:
        token, node, rank = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("token", "node", "rank"))
        order = np.lexsort((node, rank, token))
        token, node = token[order], node[order]
        new = np.diff(token, prepend=~token[:1]) != 0
        hub = node[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(token) else node
        pairs = np.unique(np.stack([hub, node])[:, hub != node], axis=1)
        return pa.table({"hub": pairs[0], "node": pairs[1]})

    first = nodes.select("node", "rank", "first")
    rare = (first.mapInArrow(deal, "shard int, token binary, node binary, rank binary").groupBy("shard")
            .applyInArrow(join, "hub long, node long"))
    rows = first.mapInArrow(plain, "token long, node long, rank long").distinct()
    hubs = rows.groupBy("token").agg(F.min(F.struct("rank", "node")).alias("hub")).select("token", F.col("hub.node").alias("hub"))
    common = rows.join(hubs, "token").where("hub <> node").select("hub", "node")
    return rare.union(common).distinct()


def _sifted(stars: DataFrame, heads: DataFrame, percent: int, shards: int) -> DataFrame:
    """What is left to compare around each hub: hub, node, is_pair.

    Where at most ``FEW`` nodes may be similar to another, every likely pair is a row of its own. Elsewhere the nodes
    gather anew around the one with the most likely partners. Hubs of more than ``MANY`` nodes stay as they are.
    """

    def sift(rows: pa.Table) -> pa.Table:
        hub, node, n = (rows[c].to_numpy() for c in ("hub", "node", "n"))
        outlines = rows["outline"].to_pylist()
        order = np.lexsort((node, hub))
        found = [np.zeros((3, 0), np.int64)]
        for own in np.split(order, np.flatnonzero(np.diff(hub[order])) + 1):
            a, b = _likely(n[own], [outlines[i] for i in own], percent)
            if not len(a):
                continue
            left, partners = np.unique(np.concatenate([a, b]), return_counts=True)
            is_pair = len(left) <= FEW
            if not is_pair:
                a, b = left[[partners.argmax()]], np.delete(left, partners.argmax())
            a, b = np.broadcast_arrays(node[own[a]], node[own[b]])
            ends = (np.minimum(a, b), np.maximum(a, b)) if is_pair else (a, b)
            found.append(np.stack([*ends, np.full(len(a), is_pair)]))
        hub, node, is_pair = np.concatenate(found, axis=1)
        return pa.table({"hub": hub, "node": node, "is_pair": is_pair == 1})

    counted = stars.join(stars.groupBy("hub").agg(F.count("*").alias("nodes")), "hub")
    some = counted.where(F.col("nodes") < MANY).select("hub", "node")
    some = some.union(some.select("hub", F.col("hub").alias("node")).distinct())
    left = (some.join(heads.select("node", "n", "outline"), "node")
            .withColumn("shard", F.pmod(F.xxhash64("hub"), F.lit(shards))).groupBy("shard")
            .applyInArrow(sift, "hub long, node long, is_pair boolean").distinct())
    return left.union(counted.where(F.col("nodes") >= MANY).select("hub", "node", F.lit(False)))


def _with_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text_hash, ...) with their texts.

    Most texts are needed by no row. A table with one bit for many texts keeps them from being shuffled; it has at most
    ``2 ** (NEEDED_BITS - 6)`` rows of 64 bits, however many rows ask, so it can be broadcast.
    """
    place = F.expr(f"shiftrightunsigned(xxhash64(doc_id, text_hash), 6) & {(1 << (NEEDED_BITS - 6)) - 1}")
    bit = F.expr("shiftleft(1L, int(xxhash64(doc_id, text_hash) & 63))")
    needed = rows.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits"))
    some = docs.withColumns({"_place": place, "_bit": bit}).join(
        F.broadcast(needed), (F.col("_place") == F.col("place")) & (F.col("bits").bitwiseAND(F.col("_bit")) != 0), "left_semi")
    return some.drop("_place", "_bit").join(rows, ["doc_id", "text_hash"])


def _similar(pairs: DataFrame, heads: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (hub, node) whose sets are similar enough.

    Nodes are sorted behind their hub, so a task holds one hub and reads the others past it. Hubs of very many
    nodes are compared in several places.
    """
    places = F.ceil(F.col("nodes") / 256)
    pairs = (pairs.join(pairs.groupBy("hub").agg(F.count("*").alias("nodes")), "hub")
             .select("hub", "node", F.pmod("node", places).alias("part"), F.lit(True).alias("is_member")))
    hubs = pairs.select("hub", F.col("hub").alias("node"), "part", F.lit(False).alias("is_member")).distinct()
    # written first, so that the size is known before texts would be shuffled for the join
    asked = written(pairs.union(hubs).join(heads.select("node", "doc_id", "text_hash"), "node"), "jaccard")
    rows = (_with_text(asked, docs).select("hub", "node", "part", "is_member", "text")
            .repartition("hub", "part").sortWithinPartitions("hub", "part", "is_member"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in _slices(batches):
            keep = []
            for is_member, text in zip(batch.column("is_member").to_pylist(), batch.column("text").to_pylist()):
                own = shingles(text, size)
                if not is_member:
                    head = own
                keep.append(is_member and _is_similar(own, head, percent))
            yield batch.select(["hub", "node"]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(compare, "hub long, node long")


def _is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    needed = _needed(len(a), len(b), percent)
    n, m = len(a) - needed + 1, len(b) - needed + 1
    # the sets are sorted by hash: their first and last shingles are prefixes in two more global orders
    return (min(n, m) > 0 and len(np.intersect1d(a[:n], b[:m], assume_unique=True)) > 0
            and len(np.intersect1d(a[-n:], b[-m:], assume_unique=True)) > 0
            and len(np.intersect1d(a, b, assume_unique=True)) >= needed)


def _bridges(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between nodes around one hub that are not yet in one group; ``members`` has hub, node, doc_id, text_hash, root, n.

    The nodes are cut into blocks of bounded size, and each pair of blocks counts all its intersections as one
    matrix product. Blocks of the hub's largest group only meet blocks of the other nodes, so a group of very many near
    copies is not compared with itself. One link for each two groups is returned, not every similar pair.
    """
    groups = members.groupBy("hub", "root").agg(F.count("*").alias("nodes"), F.sum("n").alias("all"))
    largest = groups.groupBy("hub").agg(F.max(F.struct("nodes", "all", "root")).alias("main"), F.count("*").alias("groups"),
                                        F.sum("nodes").alias("nodes"), F.sum("all").alias("all")).where("groups > 1")
    blocks = lambda nodes, all_of: F.greatest(F.ceil(nodes / MEMBERS), F.ceil(all_of / BLOCK)).cast("int")
    hubs = largest.select("hub", F.col("main.root").alias("main"), blocks(F.col("main.nodes"), F.col("main.all")).alias("mains"),
                          blocks(F.col("nodes") - F.col("main.nodes"), F.col("all") - F.col("main.all")).alias("rests"))
    is_main = F.col("root") == F.col("main")
    own = F.pmod(F.xxhash64("node"), F.when(is_main, F.col("mains")).otherwise(F.col("rests"))).cast("int") + F.when(is_main, F.col("rests")).otherwise(0)
    other = F.explode(F.sequence(F.lit(0), F.col("rests") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))))
    asked = written(members.join(hubs, "hub").select("hub", "node", "doc_id", "text_hash", "root", own.alias("own"), other.alias("other")), "jaccard")
    dealt = _with_text(asked, docs).select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "root", "text")

    def link(rows: pa.Table) -> pa.Table:
        node, root = (rows[c].to_numpy() for c in ("node", "root"))
        sets = [shingles(t, size) for t in rows["text"].to_pylist()]
        lengths = np.array([len(s) for s in sets])
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), lengths)
        shared = held[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 2048):
            here = (column >= start) & (column < start + 2048)
            has = np.zeros((len(sets), 2048), np.float32)
            has[owner[here], column[here] - start] = 1
            common += has @ has.T
        needed = -(-percent * (lengths[:, None] + lengths[None, :]) // (100 + percent))
        a, b = np.nonzero((common >= needed) & (root[:, None] < root[None, :]))
        _, one = np.unique(np.stack([root[a], root[b]]), axis=1, return_index=True)
        return pa.table({"hub": node[a[one]], "node": node[b[one]]})

    return dealt.groupBy("hub", "low", "high").applyInArrow(link, "hub long, node long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least ``percent`` of their union.

    Words are what stands between white space, with A-Z lower-cased; a shingle is ``size`` words in a row, or the
    whole text if it has fewer. Returns per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included). Null texts and texts without words have 0 shingles and no links. Rows with a
    null id are left out of the groups and returned with a null component; repeated ids are linked like any others.
    """
    docs = text_rows(docs).withColumn("text_hash", F.xxhash64("text"))
    shards = (docs.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0) // SHARD + 1
    frequent = _frequent_shingles(docs, size)
    nodes = written(_nodes(docs, size, percent, frequent), "jaccard")
    real = nodes.where("n > 0 AND doc_id IS NOT NULL")
    stars = written(_stars(real, frequent, shards), "jaccard")
    heads = written(real.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "n", "outline")).alias("head"))
                    .select("node", "head.*"), "jaccard")
    sifted = written(_sifted(stars, heads, percent, shards), "jaccard")
    pairs, stars = (sifted.where(F.col("is_pair") == kind).select("hub", "node") for kind in (True, False))
    close = written(_similar(pairs.union(stars).distinct(), heads, docs, size, percent), "jaccard")
    groups = connected_components(close.select(F.col("hub").alias("a"), F.col("node").alias("b")))
    members = (stars.join(groups, "node", "left").join(heads.select("node", "doc_id", "text_hash", "n"), "node")
               .select("hub", "node", "doc_id", "text_hash", F.coalesce("root", "node").alias("root"), "n"))
    links = close.union(_bridges(members, docs, size, percent))
    groups = connected_components(links.select(F.col("hub").alias("a"), F.col("node").alias("b")))
    label = (real.select("node", "doc_id").join(groups, "node", "left").groupBy(F.coalesce("root", "node").alias("root"))
             .agg(F.min("doc_id").alias("component_id")))
    by_node = (real.select("node").distinct().join(groups, "node", "left")
               .select("node", F.coalesce("root", "node").alias("root")).join(label, "root").select("node", "component_id"))
    linked = real.join(by_node, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.union(nodes.where("n = 0 OR doc_id IS NULL").select("doc_id", "n", "doc_id"))
