"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles.  Its signature
holds ``CHUNKS * WIDTH`` MinHash values of 16 bits, cut into chunks of
``WIDTH`` values.  Two signatures that differ in fewer than
``CHUNKS * (ERRORS + 1)`` values differ in at most ``ERRORS`` values of some
chunk (pigeonhole), so a document is indexed under every chunk with every
choice of ``ERRORS`` values left out, and each such pair meets under a key.
At the linking similarity of 0.75 about one pair in ten thousand shares no
key.  Links are confirmed on the full shingle sets, never on signatures.

Documents with equal sets form one class and only classes are compared.
Groups of thousands of near copies are resolved without listing their
pairs: first every class is compared with one pivot of each of its keys,
twice; then classes that a key still holds in different components are
compared with the key's other members, in blocks of bounded size, first for
the likeliest link of each and then for all that are left.  Blocks hold the
full sets of all but very long texts, so they give links, not candidates.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.batches import pieces
from folio.llm.words import BASE, mix, shingle_hashes, word_hashes
from folio.operators.graph import connected_components
from folio.session import broadcast_if_small, settle, ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CHUNKS, WIDTH, ERRORS = 9, 5, 1
VALUES = CHUNKS * WIDTH
#: A linked pair agrees in fewer of the 45 values with a chance below 1 in 10,000.
LEAST_AGREEMENT = 22
#: Of 512 further values a linked pair agrees in fewer than this with a chance of about 1 in 100,000.
FINE_VALUES, LEAST_FINE = 512, 342
#: Sets of up to so many shingles are compared within their block; pairs with a larger one are joined to them.
SHORT_SET = 2048
PIVOT_ROUNDS = 2
KEY_FIELDS = "key long, slot byte, class long"
BLOCK_ROWS = 1024



def _minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` scrambled MinHash values of one non-empty shingle set."""
    least = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    with np.errstate(over="ignore"):
        factors = (mix(np.arange(1, count + 1, dtype=np.uint64) * BASE) | np.uint64(1))[:, None]
        for start in range(0, len(shingles), 2048):
            np.minimum(least, (factors * shingles[None, start:start + 2048]).min(axis=1), out=least)
        return mix(least)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash values of one non-empty shingle set."""
    return (_minima(shingles, VALUES) & np.uint64(0xFFFF)).astype(np.uint16)


def _fine_signatures(batches):
    """A second signature, of many 8-bit values, for classes whose links stay open; short sets come along."""
    for batch in batches:
        fine = [(_minima(mix(_unpacked(raw)), FINE_VALUES) & np.uint64(0xFF)).astype(np.uint8).tobytes()
                for raw in batch.column("shingles").to_pylist()]
        short = [raw if len(raw) <= 5 * SHORT_SET else None for raw in batch.column("shingles").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), pa.array(fine, pa.binary()), pa.array(short, pa.binary())],
            names=["class", "fine", "short"])


def _shingle_sets(batches):
    """For each slice of rows: its ids and the sorted, distinct shingles of each text."""
    for batch in pieces(batches, "text"):
        shingles, bounds = shingle_hashes(*word_hashes(batch.column("text")), SHINGLE_WORDS)
        yield batch.column("id"), [np.unique(shingles[start:end])
                                   for start, end in zip(bounds[:-1], bounds[1:])]


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _marks(batches):
    for ids, sets in _shingle_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            names=["id", "n_shingles", "class", "signature"])


def _packed_sets(batches):
    """Sets as 40-bit hashes: a set of 20,000 has a false match with a chance of 1 in 2,700."""
    for _, sets in _shingle_sets(batches):
        sets = [s for s in sets if len(s)]
        packed = [pack(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_name(s) for s in sets], pa.int64()), pa.array(packed, pa.binary())],
            names=["class", "shingles"])


def pack(shingles: np.ndarray) -> bytes:
    """A set as sorted 40-bit hashes."""
    return np.unique(shingles & np.uint64((1 << 40) - 1)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def key_rows(classes: pa.Array, keys: np.ndarray) -> pa.RecordBatch:
    """Rows ``(key, slot, class)``; column ``slot`` of ``keys`` holds the keys of that slot."""
    rows, slots = keys.shape
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(slots, dtype=np.int8), rows)),
         pa.array(np.repeat(classes.to_numpy(), slots))], names=["key", "slot", "class"])


def first_slot(same: np.ndarray) -> np.ndarray:
    """The first slot in which pairs share a key, given which of their values agree."""
    same = same.reshape(len(same), CHUNKS, WIDTH)
    chunk = (same.sum(axis=2) >= WIDTH - ERRORS).argmax(axis=1)
    return chunk * WIDTH + same[np.arange(len(same)), chunk].argmin(axis=1)


def _keys(batches):
    left_out = list(combinations(range(WIDTH), ERRORS))
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        values = values.reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
        keys = []
        with np.errstate(over="ignore"):
            for k, out in enumerate(left_out):
                total = (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(len(left_out)) + np.uint64(k))[None, :]
                for at in range(WIDTH):
                    if at not in out:
                        total = total * BASE + values[:, :, at] + np.uint64(1)
                keys.append(mix(total))
        yield key_rows(batch.column("class"), np.stack(keys, axis=2).reshape(len(values), -1))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two sorted, distinct arrays is 0.75 or more."""
    if 100 * min(len(a), len(b)) < SIMILARITY_PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILARITY_PERCENT * (len(both) - shared)


def _confirm(batches):
    """Rows sorted by (pivot, part), the pivot's own row first; keeps one set at a time."""
    pivot, held = None, None
    for batch in batches:
        found = []
        for hub, other, raw in zip(*(batch.column(c).to_pylist() for c in ("dst", "src", "shingles"))):
            own = _unpacked(raw)
            if other is None:
                pivot, held = hub, own
            elif hub == pivot and linked(held, own):
                found.append((other, hub))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())],
            names=["src", "dst"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``(src, dst)`` pairs whose full sets (``class, shingles``) are similar enough.

    The partners of a busy ``dst`` are dealt over many tasks; each gets the
    set of ``dst`` once, then streams the others past it.
    """
    dealt = pairs.select("src", "dst", F.pmod(F.xxhash64("src"), F.lit(4096)).alias("part"))
    hubs = (dealt.select("dst", "part").distinct()
            .join(sets.withColumnRenamed("class", "dst"), "dst")
            .select(F.lit(None).cast("long").alias("src"), "dst", "part", "shingles"))
    others = (dealt.join(sets.withColumnRenamed("class", "src"), "src")
              .select("src", "dst", "part", "shingles"))
    return (hubs.unionByName(others).repartition("dst", "part")
            .sortWithinPartitions("dst", "part", F.col("src").asc_nulls_first())
            .mapInArrow(_confirm, "src long, dst long"))


def _values(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, VALUES)


def _agreement(batches):
    for batch in batches:
        if batch.num_rows:
            same = np.count_nonzero(_values(batch.column("a")) == _values(batch.column("b")), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("src"), batch.column("dst"), pa.array(same, pa.int32())],
                names=["src", "dst", "agreement"])


class _Block:
    """The own rows of one block, which visiting rows are compared with."""

    def __init__(self, rows: list[tuple]):
        names, components, marks, fine, self.sets = zip(*rows)
        self.names, self.components = np.array(names), np.array(components)
        self.marks, self.fine = np.array(marks), np.array(fine)

    def partners(self, component, slot, marks, fine, raw, slot_of, best: bool):
        """``(class, sure)`` of own rows in other components that a visiting row may link with.

        Where both full sets are here, only true links are given, and are sure.
        """
        same = self.marks == marks
        agree = np.where(self.components != component, np.count_nonzero(same, axis=1), 0)
        close = np.flatnonzero(agree >= LEAST_AGREEMENT)
        if len(close):
            close = close[np.count_nonzero(self.fine[close] == fine, axis=1) >= LEAST_FINE]
        if len(close) and best:
            close = close[agree[close].argmax(keepdims=True)]
        elif len(close):
            close = close[slot_of(same[close]) == slot]
        own = _unpacked(raw) if raw is not None and len(close) else None
        for at in close:
            if own is None or self.sets[at] is None:
                yield int(self.names[at]), False
            elif linked(own, _unpacked(self.sets[at])):
                yield int(self.names[at]), True


def _across(slot_of, best: bool):
    """Pairs within a block that agree enough and lie in different components.

    Rows are sorted by (key, block), the block's own rows before the visiting
    ones.  Own rows that ``roam`` are compared with the block as visitors are.
    A pair that shares several keys is given for the first only; with ``best``
    such a row gives one pair, with the member that agrees most.
    """
    def settled(rows):
        """The block of all own rows, and the pairs among them."""
        block = _Block([row[:5] for row in rows])
        return block, [(own, *other) for own, component, marks, finer, raw, slot, roams in rows if roams
                       for other in block.partners(component, slot, marks, finer, raw, slot_of, best)]

    def table(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
             pa.array([x[2] for x in found], pa.bool_())], names=["src", "dst", "sure"])

    def run(batches):
        current, rows, block = None, [], None
        for batch in batches:
            columns = [batch.column(c).to_pylist()
                       for c in ("key", "block", "visits", "roams", "slot", "class", "component", "short")]
            values = _values(batch.column("signature")) if batch.num_rows else []
            fine = np.frombuffer(b"".join(batch.column("fine").to_pylist()), np.uint8).reshape(-1, FINE_VALUES)
            found = []
            for key, number, visits, roams, slot, own, component, raw, marks, finer in zip(*columns, values, fine):
                if (key, number) != current:
                    if rows and block is None:
                        found += settled(rows)[1]
                    current, rows, block = (key, number), [], None
                if not visits:
                    rows.append((own, component, marks, finer, raw, slot, roams))
                elif rows:
                    if block is None:
                        block, among = settled(rows)
                        found += among
                    found += [(own, *other) for other in
                              block.partners(component, slot, marks, finer, raw, slot_of, best)]
            yield table(found)
        if rows and block is None:
            yield table(settled(rows)[1])
    return run


def _labelled(buckets: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return buckets.withColumn("component", F.col("class"))
    names = components.withColumnRenamed("vertex", "class")
    return (buckets.join(names, "class", "left")
            .select("key", "slot", "class", F.coalesce("component", "class").alias("component")))


def _pivot_pairs(labelled: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Each class with the pivot that most of its keys share, if their signatures agree enough."""
    pivots = settle(labelled.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("class", F.lit(turn)).alias("place"), F.col("class").alias("dst"),
                       F.col("component").alias("other"))).alias("pivot"),
        F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("key", "pivot.dst", "pivot.other"), "pivots")
    shared = (labelled.join(pivots, "key").where("component != other")
              .groupBy(F.col("class").alias("src"), "dst").agg(F.count("*").alias("n")))
    pairs = shared.groupBy("src").agg(F.max(F.struct("n", "dst")).alias("most")).select("src", "most.dst")
    marks = classes.select("class", "signature")
    return (pairs.join(marks.toDF("src", "a"), "src").join(marks.toDF("dst", "b"), "dst")
            .mapInArrow(_agreement, "src long, dst long, agreement int")
            .where(F.col("agreement") >= LEAST_AGREEMENT).select("src", "dst"))


def _remaining_pairs(labelled: DataFrame, classes: DataFrame, slot_of, best: bool) -> DataFrame:
    """Pairs ``(src, dst, sure)`` that share a key, agree enough and still lie in different components.

    A key's rows are dealt into blocks.  Rows outside the key's largest
    component also visit every other block, so no pair is missed and the
    largest component is never compared with itself.
    """
    sizes = (labelled.groupBy("key", "component").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.sum("n").alias("rows"), F.count("*").alias("components"),
                                 F.max_by("component", "n").alias("largest"))
             .where("components > 1"))
    open_keys = settle(sizes.select("key", "largest", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks")),
                       "open_keys")
    rows = (labelled.join(open_keys, "key")
            .join(classes, "class"))
    kept = ["slot", "class", "component", "signature", "fine", "short"]
    own_block, roams = F.pmod(F.xxhash64("class"), "blocks"), F.col("component") != F.col("largest")
    home = rows.select("key", own_block.alias("block"), F.lit(False).alias("visits"), roams.alias("roams"), *kept)
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda block: block != own_block)
    visits = (rows.where(roams & (F.col("blocks") > 1))
              .select("key", F.explode(others).alias("block"), F.lit(True).alias("visits"),
                      F.lit(True).alias("roams"), *kept))
    return (home.unionByName(visits).repartition("key", "block")
            .sortWithinPartitions("key", "block", "visits")
            .mapInArrow(_across(slot_of, best), "src long, dst long, sure boolean")
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), "sure").distinct())


def _first_hops(links: DataFrame) -> DataFrame:
    """Classes with the pivot of their pivot: no whole components, but never two in one."""
    hops = links.groupBy("src").agg(F.min("dst").alias("dst"))
    further = hops.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
    return hops.join(further, "dst", "left").select(
        F.col("src").alias("vertex"), F.coalesce("next", "dst").alias("component"))


def link_classes(classes: DataFrame, keys: DataFrame, sets_of, slot_of=first_slot) -> DataFrame:
    """Components ``(vertex, component)`` of classes that share a key and have similar full sets.

    ``classes(class, signature)`` are compared where they meet in
    ``keys(key, slot, class)``; ``sets_of(wanted)`` gives ``(class,
    shingles)`` of at least the classes of ``wanted``, and ``slot_of`` the
    first slot that pairs share.  Classes without a link are left out.
    """
    shared = settle(keys.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                    .where("low < high").select("key"), "shared_keys")
    buckets = settle(keys.join(shared, "key"), "buckets")
    sets = settle(sets_of(buckets.select("class").distinct()), "sets")
    links, components = None, None
    for turn in range(PIVOT_ROUNDS):
        pairs = settle(_pivot_pairs(_labelled(buckets, components), classes, turn), "pairs")
        found = settle(confirmed(pairs, sets), "links")
        links = found if links is None else links.unionByName(found)
        components = settle(_first_hops(found), "hops") if turn + 1 < PIVOT_ROUNDS else connected_components(links)
    fine = settle(classes.select("class", "signature").join(
        sets.mapInArrow(_fine_signatures, "class long, fine binary, short binary").dropDuplicates(["class"]), "class"), "fine")
    for best in (True, False):
        pairs = settle(_remaining_pairs(_labelled(buckets, components), fine, slot_of, best), "pairs")
        found = settle(pairs.where("sure").select("src", "dst").unionByName(
            confirmed(pairs.where("NOT sure"), sets)), "links")
        if not found.isEmpty():
            components = connected_components(found.unionByName(
                components.select(F.col("vertex").alias("src"), F.col("component").alias("dst"))))
    return components


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more, transitively.

    Returns ``(id, n_shingles, component)``, one row per input row;
    ``component`` is the smallest id reachable over such links, the own id
    included.  A NULL or wordless text has no shingles and links with
    nothing.  A row without an id keeps a NULL component unless it is
    linked, and never names a component.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marks = settle(docs.mapInArrow(_marks, "id long, n_shingles long, class long, signature binary"),
                   "marks")
    classes = settle(marks.where("class IS NOT NULL").groupBy("class")
                     .agg(F.min("id").alias("id"), F.min("signature").alias("signature")), "classes")

    def sets_of(wanted: DataFrame) -> DataFrame:
        ids = settle(wanted.join(classes, "class").select("id"), "wanted")
        return (docs.join(broadcast_if_small(ids), "id", "left_semi")
                .mapInArrow(_packed_sets, "class long, shingles binary"))

    components = link_classes(classes, classes.select("class", "signature")
                              .mapInArrow(_keys, KEY_FIELDS), sets_of)
    named = classes.join(components.withColumnRenamed("vertex", "class"), "class", "left") \
        .select("class", "id", F.coalesce("component", "class").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    named = settle(named.join(least, "component").select("class", "least"), "named")
    return (marks.join(named, "class", "left")
            .select("id", "n_shingles", F.coalesce("least", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id and texts without words always stay.
    """
    groups = near_duplicate_components(docs, id_column, text_column)
    dropped = settle(groups.where("id != component").select(F.col("id").alias("__dropped")).distinct(),
                     "dropped_ids")
    return docs.join(broadcast_if_small(dropped), F.col(id_column) == F.col("__dropped"), "left_anti")


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest id of a group is the one to keep."""
    groups = near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles",
                         F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))
