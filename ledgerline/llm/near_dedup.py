"""Similarity join of documents on their word shingles, by set partitioning.

Two sets of similar size whose Jaccard similarity reaches the threshold differ
in at most k elements, k following from the sizes. The domain of shingles is
split by hash into blocks of a few partitions. So many blocks are made that in
at least some of them two such sets differ in too few elements to touch every
subset of partitions: they agree on one subset as a whole. A document's
signatures are the hashes of its content in every subset, so each link between
two documents shows as a shared signature, and none is missed.

Sets are compared within bands of sizes; a set joins its own band and the one
below, where its smaller partners are. Documents with a common signature are
grouped around the first document of the signature. Parity sketches of a few
bytes show which of them differ too much from all others; only what is left is
compared exactly, on the full sets. A group of any number of copies is thereby
spread over as many signatures as its documents have, equal sets are compared
once, and groups too large for a task are compared in blocks: each with the
group's first document, then only what that left unconnected with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import materialize, read, release_memory, row_key
from ledgerline.llm.words import WordHasher, mix, shingle_set, spans
from ledgerline.session import ship_package

#: Shingles of one block of documents in an exact comparison: what a task holds.
BLOCK_SHINGLES = 4_000_000
#: Documents of a group whose sketches are compared pair by pair; larger groups skip the sketches.
SKETCHED_GROUP = 1000
#: Distinct sets that a task remembers, to send the signatures of equal ones once.
REMEMBERED_SETS = 200_000


@dataclass(frozen=True)
class Similarity:
    """Link sets A, B when ``100 * |A & B| >= percent * |A | B|``.

    ``words`` is the length of a shingle, ``parts`` the partitions of a block
    and ``spoiled`` how many of them may differ in a block that still counts.
    """

    words: int = 5
    percent: int = 80
    parts: int = 2
    spoiled: int = 1


@lru_cache(maxsize=4)
def _bands(percent: int) -> np.ndarray:
    """Smallest size of each band: partners of a set are at most one band up."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


def _blocks(low_of_next: int, rule: Similarity) -> tuple[int, int, int]:
    """For the band that ends before ``low_of_next``: in how many elements two
    linked sets differ at most, the number of blocks, and in how many of them,
    at least, such sets agree on a subset."""
    small = low_of_next - 1
    differ = (100 - rule.percent) * (small + small * 100 // rule.percent) // (100 + rule.percent)
    lost = differ // (rule.spoiled + 1)
    agree = 1 + (lost + 1) // 6
    return differ, lost + agree, agree


def signatures(shingles: np.ndarray, rule: Similarity) -> np.ndarray:
    """The signatures of a set of shingle hashes, for its two bands.

    Subsets with few elements are shared by chance. As linked sets agree in
    several blocks, those with a thin subset are left out where a set has fewer
    of them than that; whichever of two linked sets leaves out more still has a
    shared signature that the other keeps as well. Sets with empty subsets in
    too many blocks add their smallest elements instead: of one more than may
    differ, two such sets have one in common.
    """
    lows = _bands(rule.percent)
    own = int(np.searchsorted(lows, shingles.size, "right")) - 1
    found = []
    for band in range(max(0, own - 1), own + 1):
        differ, blocks, agree = _blocks(int(lows[band + 1]), rule)
        if not differ:
            continue  # only equal sets are linked
        cell = ((shingles >> np.uint64(20)) % np.uint64(blocks * rule.parts)).astype(np.int64)
        sums = np.zeros(blocks * rule.parts, np.uint64)
        np.add.at(sums, cell, mix(shingles + np.uint64(band)))
        counts = np.bincount(cell, minlength=sums.size).reshape(blocks, rule.parts)
        sums = sums.reshape(blocks, rule.parts)
        subsets = list(combinations(range(rule.parts), rule.parts - rule.spoiled))
        content = np.stack([sums[:, s].sum(axis=1, dtype=np.uint64) for s in subsets], axis=1)
        sizes = np.stack([counts[:, s].sum(axis=1) for s in subsets], axis=1)
        thinnest = sizes.min(axis=1)
        least = next((n for n in (3, 2, 1) if (thinnest < n).sum() < agree), 0)
        if not least:
            found.append(mix(shingles[:differ + 1] + np.uint64(band + 1 << 50)))
        place = np.arange(content.size, dtype=np.uint64).reshape(content.shape) + np.uint64(band << 40)
        found.append(mix(content + mix(place))[sizes >= max(1, least)])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of some hash cells, at least as many as shingles, whether it
    holds an odd number of them. Sketches of two sets differ in no more cells
    than the sets differ in elements; see ``sketches_allow``."""
    cells = max(64, 1 << int(shingles.size).bit_length())
    counts = np.bincount((mix(shingles) & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def sketches_allow(a: tuple[int, int, int], b: tuple[int, int, int], percent: int) -> bool:
    """Whether two sets may be similar, given each one's size, number of cells
    and sketch as a number."""
    (size_a, cells_a, x), (size_b, cells_b, y) = a, b
    while cells_a != cells_b:  # fold the longer sketch
        if cells_a < cells_b:
            cells_a, x, cells_b, y = cells_b, y, cells_a, x
        cells_a //= 2
        x = (x >> cells_a) ^ (x & ((1 << cells_a) - 1))
    return (x ^ y).bit_count() * (100 + percent) <= (size_a + size_b) * (100 - percent)


def _signature_rows(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, known = WordHasher(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, whole, lists = part["doc_id"].to_numpy(zero_copy_only=False), [], []
                for doc, text in zip(ids.tolist(), part["text"]):
                    shingles = shingle_set(hashed(text.as_py()), rule.words)
                    own = int(mix(np.array([doc]).astype(np.uint64))[0])
                    lists.append(np.empty(0, np.uint64))
                    if not shingles.size:  # linked with nothing: a set of its own
                        whole.append((own, 0, 0, None, None))
                        continue
                    content = int(mix(shingles).sum(dtype=np.uint64)), int(shingles.sum(dtype=np.uint64)) | 1
                    if content in known:  # its signatures have been sent
                        whole.append((own, 0, shingles.size, parity_sketch(shingles), known[content]))
                        continue
                    if len(known) == REMEMBERED_SETS:
                        known.clear()
                    known[content] = doc
                    whole.append((*content, shingles.size, parity_sketch(shingles), None))
                    lists[-1] = signatures(shingles, rule)
                sizes = [s.size for s in lists]
                n = sum(sizes)
                tops, checks, counts, sketches, copied = zip(*whole)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([np.array(tops, np.uint64), *lists]).view(np.int64)),
                    pa.array(np.concatenate([np.array(checks, np.uint64), np.zeros(n, np.uint64)]).view(np.int64)),
                    pa.array(np.concatenate([ids, np.repeat(ids, sizes)]).astype(np.int64)),
                    pa.array(np.concatenate([counts, np.full(n, -1)]).astype(np.int64)),
                    pa.concat_arrays([pa.array(sketches, pa.binary()), pa.nulls(n, pa.binary())]),
                    pa.concat_arrays([pa.array(copied, pa.int64()), pa.nulls(n, pa.int64())]),
                ], names=["signature", "tag", "doc_id", "n_shingles", "sketch", "copy_of"])
        release_memory()

    return run


def _possible(percent: int):
    """Of rows sorted by hub, those with a possible partner in their group."""
    def alive(group: list[tuple]) -> list[int]:
        known = [(n, 8 * len(s), int.from_bytes(s, "little")) if s else None for _, _, n, s in group]
        paired = [k is None for k in known]
        for i, own in enumerate(known):
            if not paired[i]:
                for j, other in enumerate(known):
                    if i != j and (other is None or sketches_allow(own, other, percent)):
                        paired[i] = paired[j] = True
                        break
        return [member for (_, member, _, _), p in zip(group, paired) if p]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        hubs, members = [], []
        for hub, group in groupby(rows(), key=lambda r: r[0]):
            found = alive(list(group))
            hubs += [hub] * len(found)
            members += found
            if len(hubs) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(members, pa.int64())], names=["hub", "member"])
                hubs, members = [], []
        yield pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(members, pa.int64())], names=["hub", "member"])

    return run


def link_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links reach among ``sets``.

    Walks the links breadth first. Of two linked sets, ordered by how rare their
    shingles are in the group, the rarest ones of each have one in common: as
    many as may be missing from the other set, and one more. Only sets that
    share such a shingle are compared, so texts that have no more than a
    template in common cost no more than their number.
    """
    sizes = np.array([s.size for s in sets])
    at = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    code = np.argsort(np.argsort(often, kind="stable"))[code]  # numbered from the rarest
    by_rarity = np.lexsort((code, owner))
    code = code[by_rarity]
    rare = np.arange(code.size) - at[owner] < (sizes - -(-percent * sizes // 100) + 1)[owner]
    holders, held = owner[rare], code[rare]
    order = np.argsort(held, kind="stable")
    holders = holders[order]
    ends = np.cumsum(np.bincount(held, minlength=often.size))
    begins = np.concatenate([[0], ends[:-1]])
    waiting = ends - begins  # holders of a rare shingle that no link has reached
    prefix = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(sets)))])
    label, marked = np.full(len(sets), -1), np.zeros(often.size, bool)

    def reach(found: np.ndarray, first: int) -> None:
        label[found] = first
        np.subtract.at(waiting, held[spans(prefix[found], prefix[found + 1])[0]], 1)

    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        reach(np.array([first]), first)
        queue = [first]
        while queue:
            i = queue.pop()
            mine = held[prefix[i]:prefix[i + 1]]
            mine = mine[waiting[mine] > 0]
            if not mine.size:
                continue
            near = np.unique(holders[spans(begins[mine], ends[mine])[0]])
            near = near[label[near] < 0]
            marked[code[at[i]:at[i + 1]]] = True
            entries, starts = spans(at[near], at[near + 1])
            shared = np.add.reduceat(marked[code[entries]], starts, dtype=np.int64)
            marked[code[at[i]:at[i + 1]]] = False
            linked = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
            if linked.size:
                reach(linked, first)
                queue.extend(linked.tolist())
    return label


def _compare(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, ids, sets = WordHasher(), [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids.append(part["doc_id"].to_numpy())
                sets.extend(shingle_set(hashed(t.as_py()), rule.words) for t in part["text"])
        docs = np.concatenate(ids)
        order = np.argsort(docs)
        first = order[link_within([sets[i] for i in order], rule.percent)]
        a, b = docs[order], docs[first]
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return run


def _with_partners(members: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """``members`` (hub, member) without those whose sketches differ too much
    from all others of their group. Signatures are also shared by chance, and
    this spares most of those documents' texts the way to the comparison."""
    sizes = materialize(members.groupBy("hub").agg((F.count(F.lit(1)) > SKETCHED_GROUP).alias("large")), "hub-sizes")
    members = members.join(sizes, "hub")
    small = (members.where("NOT large").join(sets, "member").select("hub", "member", "n_shingles", "sketch")
             .repartition("hub").sortWithinPartitions("hub").mapInArrow(_possible(rule.percent), "hub long, member long"))
    return materialize(small.unionByName(members.where("large").select("hub", "member")), "possible-partners")


def _blocks_of(shingles):
    return F.coalesce(F.ceil(F.sum(shingles) / BLOCK_SHINGLES), F.lit(0)).cast("int")


def _linked(members: DataFrame, sizes: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """Components (node, component) of the links within each hub's group.

    ``members`` (hub, member) are the groups, each with its hub, ``sizes`` has
    every member's n_shingles. A group is compared in blocks that all hold the
    hub, which connects most copies at a cost that grows with the group. Only
    documents still apart from their hub then meet the group's other blocks.
    """
    def compare(placed: DataFrame) -> DataFrame:
        return (placed.withColumnRenamed("member", "doc_id").join(texts, "doc_id")
                .groupBy("hub", "i", "j").applyInArrow(_compare(rule), "a long, b long"))

    def block(number):
        return F.pmod(F.xxhash64("member"), number).cast("int")

    # Written, so that the joins can split the rows of a hot hub.
    blocks = materialize(members.join(sizes, "member").groupBy("hub").agg(_blocks_of("n_shingles").alias("blocks")), "hub-blocks")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    found = connected_components(compare(members.join(blocks, "hub").select(
        "hub", "member", F.explode(F.when(F.expr("member = hub"), everywhere).otherwise(F.array(block(F.col("blocks"))))).alias("i"),
        F.lit(0).alias("j"))))
    large = blocks.where("blocks > 1").select("hub")
    if large.isEmpty():
        return found

    hubs = large.join(found.select(F.col("node").alias("hub"), F.col("component").alias("main")), "hub", "left")
    apart = ~F.coalesce("component", "member").eqNullSafe(F.coalesce("main", "hub"))
    split = materialize(members.join(hubs, "hub").join(found.withColumnRenamed("node", "member"), "member", "left")
                        .join(sizes, "member").select("hub", "member", "n_shingles", apart.alias("apart")), "hub-members")
    parts = materialize(split.groupBy("hub").agg(
        _blocks_of(F.expr("CASE WHEN apart THEN n_shingles END")).alias("few"),
        _blocks_of(F.expr("CASE WHEN NOT apart THEN n_shingles END")).alias("many")).where("few > 0"), "hub-parts")
    # Blocks below ``few`` hold the documents apart and meet all blocks; the others meet only those.
    own = F.when(F.col("apart"), block(F.col("few"))).otherwise(F.col("few") + block(F.col("many")))
    last = F.when(F.col("apart"), F.col("few") + F.col("many")).otherwise(F.col("few")) - 1
    met = (split.join(parts, "hub").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
           .select("hub", "member", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return connected_components(compare(met).unionByName(found.toDF("a", "b")))


def similar_documents(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Group the documents (doc_id, text) that similarity links connect.

    Returns one row per doc_id: n_shingles, class_id (the smallest doc_id with
    an equal set) and component_id (the smallest doc_id that links reach). Words
    are separated by white space and compared without the case of A-Z; a text
    with fewer words than a shingle is one shingle, and one without words has
    no shingles and no links. A doc_id that is repeated counts once, as the
    union of its rows' links with the largest n_shingles; rows without a doc_id
    can't be named in the result and are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    rows = texts.mapInArrow(_signature_rows(rule), "signature long, tag long, doc_id long, n_shingles long, sketch binary, copy_of long")
    same = Window.partitionBy("signature", "tag").orderBy("doc_id")
    met = materialize(
        rows.withColumn("first_id", F.first("doc_id").over(same)).where("n_shingles >= 0 OR first_id < doc_id")
        .select("doc_id", "first_id", "n_shingles", "sketch", "copy_of").distinct(), "signature-groups")
    sets = met.where("n_shingles >= 0")
    # A set's other copies in a task take the class of the one whose signatures were sent.
    sent = materialize(sets.where("copy_of IS NULL").groupBy("doc_id").agg(F.min("first_id").alias("class_id")), "sent-classes")
    copies = (sets.where("copy_of IS NOT NULL").select("doc_id", "n_shingles", "sketch", F.col("copy_of").alias("sent_id"))
              .join(sent.withColumnRenamed("doc_id", "sent_id"), "sent_id").drop("sent_id"))
    known = sets.where("copy_of IS NULL").select("doc_id", F.col("first_id").alias("class_id"), "n_shingles", "sketch").unionByName(copies)
    one_text = F.min("sketch") == F.max("sketch")
    classes = known.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_shingles").alias("n_shingles"),
                                          F.when(one_text, F.min("sketch")).alias("sketch"))
    least = classes.groupBy("class_id").agg(F.min("doc_id").alias("least_id"))
    classes = materialize(classes.join(least, "class_id").select(
        "doc_id", F.least("class_id", "least_id").alias("class_id"), "n_shingles", "sketch"), "shingle-classes")

    # Pairs of a document and the first one of a shared signature, by class.
    name = classes.select("doc_id", "class_id")
    pairs = (met.where("n_shingles < 0").select("doc_id", "first_id")
             .join(name, "doc_id").select("first_id", F.col("class_id").alias("member"))
             .join(name.withColumnRenamed("doc_id", "first_id"), "first_id")
             .where("member <> class_id").select(F.col("class_id").alias("hub"), "member").distinct())
    pairs = materialize(pairs, "candidate-pairs")
    members = pairs.unionByName(pairs.select("hub", F.col("hub").alias("member")).distinct())
    sets = classes.select(F.col("doc_id").alias("member"), "n_shingles", "sketch")
    found = _linked(_with_partners(members, sets, rule), sets.drop("sketch"), texts, rule)
    return classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", "class_id", F.coalesce("component", "class_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each
    group of similar ones. Rows are judged by their own text, also where a
    doc_id is repeated or missing; those that repeat both stay or go together."""
    rows = docs.select(row_key(docs).alias("doc_id"), "text")
    linked = similar_documents(rows, rule).select("component_id", F.col("doc_id").alias("key"))
    copies = linked.where("component_id <> key")
    groups = materialize(copies.unionByName(copies.select("component_id", F.col("component_id").alias("key")).distinct()), "near-copies")
    ids = docs.select(row_key(docs).alias("key"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("unnamed", "doc_id", "key")).alias("first"))
    dropped = groups.select("key").join(first.select("first.key"), "key", "left_anti")
    return docs.join(dropped, row_key(docs) == dropped["key"], "left_anti")


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 % alike or more."""
    found = similar_documents(read(spark, base_dir, "documents"), Similarity(words=4, percent=85))
    return found.select("doc_id", "n_shingles", "component_id", "class_id")
