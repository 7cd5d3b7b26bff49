"""Linking texts whose word shingles overlap by at least a given share (Jaccard similarity), exactly.

Texts with equal shingle sets are one node. Nodes that may be linked are found through signatures, of which
linked nodes share at least two. Small sets have signatures of their parts: two sets that differ in at most H
shingles, dealt into H + 2 parts by hash, agree in two whole parts. Larger sets have a fixed number, each of a few
smallest hashes; two linked ones share fewer than two with a chance below one in a million millions, far below
that of equal hashes of different texts in a large corpus. Similar nodes form groups, and a token-group matrix
states which shingles occur in each group. A node is compared with a group's members only if its overlap with the
group's token union is large enough for a link. So most of a family of near copies that are not quite similar
enough is passed over group by group. Equal texts and large groups never become pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.columns import bound_batches
from agora.llm.components import connected_components, stored
from agora.llm.words import STEP, mix, shingles_of, slices

BLOCK = 256      # nodes compared with each other in one task's matrix, on average
QUERIES = 512    # nodes of other blocks compared with a block in one task, on average
GROUP = 16       # nodes sharing a token union
SPARE = 10       # one part more for each so many
FILTER_BITS = 26 # of the filter for the texts to compare, 8 MB; where it fills up, more texts are read twice
TOKENS = 4096    # matrix columns held at a time
SEEN = 1 << 20   # digests of texts that a task remembers, to pass over copies
SHARED = 2       # signatures that two linked nodes have in common, at least
SMALL = 128      # shingles up to which sets have signatures of their parts
LEVELS = 16      # ways to order the shingles of a larger set
CELLS = 16       # smallest hashes kept in each order
JOINED = 4       # smallest hashes in a signature
_ORDERS = mix(np.arange(1, LEVELS + 1, dtype=np.uint64) * STEP) | np.uint64(1)
_LARGEST = 1 << 40


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Size bands, and the parts each needs for linked sets, the smaller one in the band, to agree in ``SHARED`` of them.

    The larger of two linked sets is in the smaller one's band or in the next.
    """
    edges = [1]
    while edges[-1] < _LARGEST:
        edges.append(edges[-1] * 100 // percent + 1)
    parts = [((top - 1) + (top - 1) * 100 // percent) * (100 - percent) // (100 + percent) + 1 for top in edges[1:]]
    parts = [part + SHARED - 1 if part > 1 else part for part in parts]
    return np.array(edges), np.array(parts)


def part_signatures(text: np.ndarray, hashes: np.ndarray, count: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set's parts: set index and signature.

    A part without shingles says nothing, so a few more parts are made than two linked sets can differ in. A set in
    which even more parts stay empty is dealt anew as well, as is any set that shares those parts with it. Sets too
    small to differ from a linked one without being equal have no signatures, and bands above ``SMALL`` are left out.
    """
    edges, parts = _bands(percent)
    sizes = np.bincount(text, minlength=count)
    band = np.searchsorted(edges, sizes, "right") - 1
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for family in (band, band - 1):
        wanted = (sizes > 0) & (family >= 0) & (edges[np.maximum(family, 0)] <= SMALL)
        wanted[wanted] = parts[family[wanted]] > 1
        level = 0
        while wanted.any():
            level += 1
            least = np.where(wanted, parts[np.maximum(family, 0)], 0)
            spare = least // SPARE
            many = least + spare
            first = np.cumsum(many) - many
            held = wanted[text]
            owner, shingle = text[held], hashes[held]
            dealt = mix(shingle + (family[owner] * 64 + level).astype(np.uint64) * STEP)
            cell = first[owner] + ((dealt >> np.uint64(32)) * many[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total, filled = np.zeros(many.sum(), np.uint64), np.zeros(many.sum(), bool)
            np.add.at(total, cell, dealt)
            filled[cell] = True
            of = np.repeat(np.arange(count), many)
            place = np.arange(len(of)) - first[of]
            owners.append(of[filled])
            found.append(mix(total + place.astype(np.uint64))[filled])
            wanted = np.bincount(of[~filled], minlength=count) > spare
    return np.concatenate(owners), np.concatenate(found)


def order_signatures(text: np.ndarray, hashes: np.ndarray, count: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the larger sets from their smallest hashes in several random orders: set index and signature.

    Two sets have the same smallest hash as often as their similarity says. A set whose smaller partners may be in a
    band above ``SMALL`` has these signatures.
    """
    edges, _ = _bands(percent)
    large = np.bincount(text, minlength=count) >= edges[np.searchsorted(edges, SMALL, "right")]
    held = large[text]
    owner, shingle = (np.cumsum(large) - 1)[text[held]] * CELLS, hashes[held]
    found = []
    for order in _ORDERS:
        dealt = shingle * order
        least = np.full(large.sum() * CELLS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, owner + (dealt >> np.uint64(60)).astype(np.int64), dealt)
        places = mix(order + np.arange(CELLS, dtype=np.uint64))
        found.append(mix((mix(least.reshape(-1, CELLS) + places)).reshape(-1, CELLS // JOINED, JOINED).sum(2)))
    signatures = np.concatenate(found, axis=1)
    return np.repeat(np.flatnonzero(large), signatures.shape[1]), signatures.ravel()


def _digests(text: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of shingles and a 64-bit digest of the set."""
    total = np.zeros(count, np.uint64)
    np.add.at(total, text, mix(hashes + STEP))
    sizes = np.bincount(text, minlength=count)
    return sizes, mix(total + sizes.astype(np.uint64)).view(np.int64)


def _pack(hashes: np.ndarray) -> bytes:
    """The upper five bytes of each hash: few enough to send, and two texts' shingles still meet by chance in one pair of millions."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def overlaps(rows: tuple[np.ndarray, np.ndarray], columns: tuple[np.ndarray, np.ndarray],
             shape: tuple[int, int], tokens: int) -> np.ndarray:
    """How many tokens each row set shares with each column set; sets are (set index, token number) pairs."""
    shared = np.zeros(shape, np.float64)
    by_row, by_column = np.argsort(rows[1], kind="stable"), np.argsort(columns[1], kind="stable")
    row_tokens, column_tokens = rows[1][by_row], columns[1][by_column]
    for low in range(0, tokens, TOKENS):
        parts = []
        for count, owner, order, sorted_tokens in ((shape[0], rows[0], by_row, row_tokens),
                                                   (shape[1], columns[0], by_column, column_tokens)):
            picked = slice(*np.searchsorted(sorted_tokens, (low, low + TOKENS)))
            table = np.zeros((count, min(TOKENS, tokens - low)), np.float32)
            table[owner[order[picked]], sorted_tokens[picked] - low] = 1
            parts.append(table)
        shared += parts[0] @ parts[1].T
    return shared


def links_in_block(sets: list[np.ndarray], members: int, percent: int) -> np.ndarray:
    """Which of ``sets`` (rows) are linked with which of the first ``members`` (columns).

    Members with a common smallest token stand together in groups. A group is opened only for the sets
    whose overlap with its token union allows a link with its smallest fitting member.
    """
    sizes = np.array([len(each) for each in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    tokens = int(flat.max()) + 1
    numbered = [flat[ends[i]:ends[i + 1]] for i in range(len(sets))]
    order = np.array(sorted(range(members), key=lambda i: (numbered[i].min(), sizes[i])))
    groups = [order[i:i + GROUP] for i in range(0, members, GROUP)]
    unions = [np.unique(np.concatenate([numbered[i] for i in group])) for group in groups]
    everyone = (np.repeat(np.arange(len(sets)), sizes), flat)
    bound = overlaps(everyone, (np.repeat(np.arange(len(groups)), [len(u) for u in unions]), np.concatenate(unions)),
                     (len(sets), len(groups)), tokens)
    linked = np.zeros((len(sets), members), bool)
    for place, group in enumerate(groups):
        smallest = np.maximum(sizes[group].min(), sizes * percent / 100)
        opened = np.flatnonzero((100 + percent) * bound[:, place] >= percent * (sizes + smallest) - 1e-6)
        if not len(opened):
            continue
        shared = overlaps(
            (np.repeat(np.arange(len(opened)), sizes[opened]), np.concatenate([numbered[i] for i in opened])),
            (np.repeat(np.arange(len(group)), sizes[group]), np.concatenate([numbered[i] for i in group])),
            (len(opened), len(group)), tokens)
        linked[np.ix_(opened, group)] = (100 + percent) * shared >= percent * (sizes[opened][:, None] + sizes[group])
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest member of each member's component within a square table of links."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(1, initial=len(roots)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _block_links(percent: int):
    """The function from a block's members (``query`` false) and visiting nodes to the links that join them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("query")
        nodes = table.column("node").to_numpy()
        members = int((~table.column("query").to_numpy(zero_copy_only=False)).sum())
        sets = [_unpack(each) for each in table.column("shingles").to_pylist()]
        found = [[], []]
        if members:
            linked = links_in_block(sets, members, percent)
            roots = _roots(linked[:members] | linked[:members].T)
            # One link from a node to each component of members is enough to join them.
            pairs = np.unique(np.stack((np.nonzero(linked)[0], roots[np.nonzero(linked)[1]])), axis=1)
            found = [nodes[pairs[0]], nodes[pairs[1]]]
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})
    return run


def _shingle_sets(plain: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of each wanted node, from any document with that set.

    A fixed-size filter of the nodes' first documents keeps other texts out of the shuffle.
    """
    bit = F.pmod(F.xxhash64("_first"), F.lit(1 << FILTER_BITS)) + 1
    parts = (wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, held in parts:
        bits[(part - 1) * len(held):part * len(held)] = np.frombuffer(held, np.uint8)

    def run(batches):
        for batch in batches:
            place = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for _, part in slices(batch.column(1)):
                owner, hashes = shingles_of(part, words)
                _, node = _digests(owner, hashes, len(part))
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array([_pack(hashes[ends[i]:ends[i + 1]]) for i in range(len(part))], pa.binary())],
                    names=["node", "shingles"])

    return (plain.where("_key IS NOT NULL")
            .select(F.pmod(F.xxhash64("_key"), F.lit(1 << FILTER_BITS)).alias("_bit"), "_text")
            .mapInArrow(run, "node bigint, shingles binary").dropDuplicates(["node"])
            .join(wanted.select("node"), "node"))


def similar_text_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Each document's group: ``key``, ``n_shingles`` and ``component_id``.

    Two documents link when the shared part of their distinct ``words``-word shingles is at least
    ``percent`` of the union; ``component_id`` is the smallest key reachable by links. A text with fewer words
    has its whole sequence as its only shingle; ``percent`` is at least 80. Null, empty and blank texts have no shingles and stay alone. Repeated
    rows each get their row.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    bound_batches(docs.sparkSession)
    plain = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def digest(batches):
        for batch in batches:
            for first, part in slices(batch.column(1)):
                sizes, node = _digests(*shingles_of(part, words), len(part))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(node), pa.array(sizes)],
                                                 names=["_key", "node", "n_shingles"])

    def signatures(batches):
        seen: set[int] = set()  # copies of a text that this task has met say nothing new
        for batch in batches:
            for _, part in slices(batch.column(0)):
                owner, hashes = shingles_of(part, words)
                _, node = _digests(owner, hashes, len(part))
                new = np.zeros(len(part), bool)
                new[np.unique(node, return_index=True)[1]] = True
                new &= np.array([each not in seen for each in node.tolist()], bool)
                seen = seen if len(seen) < SEEN else set()
                seen.update(node.tolist())
                owner, hashes = owner[new[owner]], hashes[new[owner]]
                of, signature = (np.concatenate(both) for both in zip(
                    part_signatures(owner, hashes, len(part), percent), order_signatures(owner, hashes, len(part), percent)))
                yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(node[of])],
                                                 names=["signature", "node"])

    keyed = stored(plain.mapInArrow(digest, f"_key {plain.schema['_key'].dataType.simpleString()}, node bigint, n_shingles bigint"))
    nodes = keyed.where("n_shingles > 0").groupBy("node").agg(
        F.min("_key").alias("_first"), F.first("n_shingles").alias("size"))

    same = Window.partitionBy("signature")
    shared = stored(plain.select("_text").mapInArrow(signatures, "signature bigint, node bigint")
                    .select("signature", "node", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"))
                    .where("low < high").select("signature", "node", "low").distinct())
    # Sets of linked nodes are in the same size band or in neighbouring ones.
    band = F.floor(F.log("size") / math.log(100 / percent))
    families = stored(shared.groupBy("node").agg(F.min("low").alias("low"), F.count("*").alias("common"))
                      .where(F.col("common") >= SHARED).join(nodes, "node")
                      .select("node", "_first", band.alias("band"), F.xxhash64("low", band).alias("family")))
    shares = families.groupBy("family").agg(F.count("*").alias("size"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    homes = families.join(shares, "family").withColumn("place", F.pmod(F.xxhash64("node"), "blocks"))
    # A node visits the later blocks of its own family, and all blocks of the larger families with which it shares enough signatures.
    held = stored(shared.select("signature", "node").join(homes.select("node", "family", "band", "size"), "node"))
    holders = held.select("signature", "family", "band", "size").distinct()
    common = stored(holders.join(
        holders.select("signature", F.col("family").alias("other"), F.col("band").alias("other_band"),
                       F.col("size").alias("other_size")), "signature")
        .where("abs(band - other_band) <= 1 AND (size < other_size OR size = other_size AND family < other)")
        .select("signature", "family", "other"))
    ties = common.groupBy("family", "other").agg(F.count("*").alias("strength")).where(F.col("strength") >= SHARED)
    visiting = (common.join(ties, ["family", "other"]).join(held.select("signature", "family", "node"), ["signature", "family"])
                .groupBy("node", "other").agg(F.count("*").alias("strength")).where(F.col("strength") >= SHARED))
    later = homes.where("place + 1 < blocks").select(
        "node", "family", F.explode(F.sequence(F.col("place") + 1, F.col("blocks") - 1)).alias("place"))
    across = (visiting.select("node", F.col("other").alias("family")).join(shares, "family")
              .select("node", "family", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("place")))
    visits = stored(later.unionByName(across))
    crowd = visits.groupBy("family", "place").agg(F.ceil(F.count("*") / QUERIES).alias("salts"))
    members = (homes.join(crowd, ["family", "place"], "left").select(
        "node", "family", "place", F.lit(False).alias("query"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("salts", F.lit(1)) - 1)).alias("salt")))
    visitors = visits.join(crowd, ["family", "place"]).select(
        "node", "family", "place", F.lit(True).alias("query"), F.pmod(F.xxhash64("node", F.lit(1)), "salts").alias("salt"))
    sets = _shingle_sets(plain, families.select("_first", "node"), words)
    links = (members.unionByName(visitors).join(sets, "node")
             .groupBy("family", "place", "salt").applyInArrow(_block_links(percent), "a bigint, b bigint"))

    joined = connected_components(links, "a", "b")
    rooted = nodes.drop("size").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(firsts, "root").select("node", "component_id")
    grouped = keyed.where("n_shingles > 0").join(named, "node").select("_key", "n_shingles", "component_id")
    alone = keyed.where("n_shingles = 0").select("_key", "n_shingles", F.col("_key").alias("component_id"))
    return grouped.unionByName(alone).withColumnRenamed("_key", key)
