"""Prefix trie over conversations: which openings are shared, and what sharing saves.

A node stands for a distinct sequence of first turns.  Turns are numbered and
summed into prefix keys by one sort; nodes are counted from those keys.  Runs
of nodes with the same members form an edge, so a conversation's path stays
short however many turns it has.  Sorted by path, conversations are dealt to
shards, and each shard writes its part of the trie as balanced parentheses:
``findclose`` (over blocks with their least excess) delimits a subtree, ranks
over leaf pairs and cumulative arrays give its totals.  An edge that several
shards opened (the spine between neighbours) is merged by adding its parts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import BASE
from folio.session import settle, ship_package

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
#: Edges that one shard holds before it is written out.
SHARD_EDGES = 1 << 16
NOBODY = hashlib.sha256().hexdigest()
SUMMED = ("conv_id long, part int, place long, low long, high long, before long, words long, last boolean, "
          "marker boolean")
PREFIX = "conv_id long, depth long, low long, high long, before long, words long, last boolean"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
STEP = ["top", "first", "n", "bottom", "before", "saved", "ends"]
PARTS = ("first long, n long, top long, bottom long, before long, ends long, parent long, leaves long, saved long, "
         "children long, spine boolean, digest string, least long, members string")


def _power(places: np.ndarray) -> np.ndarray:
    return np.power(BASE, places.astype(np.uint64))


def _summed(batches):
    """Number the sorted turns of each conversation and sum their keys within this task.

    The last row, a marker, holds the totals of the task's last conversation
    and in ``part`` whether that is its only one.
    """
    from pyspark import TaskContext

    part, names = TaskContext.get().partitionId(), [f.split()[0] for f in SUMMED.split(", ")]
    carry, pending, started = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        words = batch.column("words").to_numpy()
        content = np.frombuffer(b"".join(batch.column("content").to_pylist()), dtype=np.uint64).reshape(-1, 2)
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        sizes = np.diff(np.append(starts, len(conv)))
        joined = carry is not None and carry[0] == conv[0]
        base = np.zeros((len(starts), 4), dtype=np.uint64)
        if joined:
            base[0] = carry[1:]
        spread = np.repeat(np.arange(len(starts)), sizes)
        with np.errstate(over="ignore"):
            place = np.arange(len(conv), dtype=np.uint64) - starts[spread].astype(np.uint64) + 1 + base[spread, 0]
            power = _power(place)
            columns = [content[:, 0] * power, content[:, 1] * power, words.astype(np.uint64)]
            sums = []
            for k, column in enumerate(columns):
                total = np.cumsum(column)
                sums.append(total - (total - column)[starts][spread] + base[spread, k + 1])
        if pending is not None:
            yield _closed(pending, not joined, names)
        last = np.append(conv[1:] != conv[:-1], True)
        pending = [conv, np.full(len(conv), part, np.int32), place.astype(np.int64), sums[0].astype(np.int64),
                   sums[1].astype(np.int64), sums[2].astype(np.int64) - words, words, last]
        started = conv[0] if started is None else started
        carry = [conv[-1], place[-1], sums[0][-1], sums[1][-1], sums[2][-1]]
    if pending is not None:
        yield _closed(pending, True, names)
        conv, *totals = (np.array([v]).astype(np.int64) for v in carry)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (conv, np.array([part], np.int32), *totals, np.array([started]).astype(np.int64),
                                   np.array([True]), np.array([True]))], names=names)


def _closed(columns: list, ended: bool, names: list[str]) -> pa.RecordBatch:
    columns[-1][-1] = ended
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns] + [pa.array(np.zeros(len(columns[0]), bool))],
                                      names=names)


def _carried(markers: list) -> tuple[dict, dict]:
    """What earlier tasks hold of a conversation that a task goes on with, and what tasks are not the last of one."""
    behind, open_ends, held = {}, {}, None
    for row in sorted(markers, key=lambda r: r["part"]):
        if held is not None and held[0] == row["words"]:  # the conversation that this task begins with
            open_ends[held[5]] = held[0]
            behind[row["part"]] = tuple(held[:5])
        own = [row["conv_id"], row["place"], row["low"], row["high"], row["before"], row["part"]]
        if held is not None and held[0] == own[0]:
            shift = pow(int(BASE), held[1], 2 ** 64)
            own[1:5] = [held[1] + own[1], held[2] + shift * own[2], held[3] + shift * own[3], held[4] + own[4]]
        held = own
    return behind, open_ends


def _prefix_keys(behind: dict, open_ends: dict):
    """Add what earlier tasks hold of a conversation to the sums of a later one."""
    def run(batches):
        for batch in batches:
            conv, part, place, low, high, before, words, last = (
                batch.column(i).to_numpy(zero_copy_only=False).copy() for i in range(8))
            for task in np.unique(part):
                if task in behind:
                    held, n, *sums = behind[task]
                    rows = (part == task) & (conv == held)
                    a, b = (np.uint64(s % 2 ** 64) for s in sums[:2])
                    shift = np.uint64(pow(int(BASE), n, 2 ** 64))
                    with np.errstate(over="ignore"):
                        low[rows] = (low[rows].astype(np.uint64) * shift + a).astype(np.int64)
                        high[rows] = (high[rows].astype(np.uint64) * shift + b).astype(np.int64)
                    place[rows] += n
                    before[rows] += sums[2]
                if task in open_ends:
                    last[(part == task) & (conv == open_ends[task])] = False
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (conv, place, low, high, before, words, last)],
                                             names=[f.split()[0] for f in PREFIX.split(", ")])
    return run


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, low, high, before, words, last)`` for every turn of ``turns(conv_id, turn, role, text)``.

    ``low`` and ``high`` are a 128-bit key of the first ``depth`` turns and
    ``before`` counts the words ahead of the turn.  One conversation may
    span many tasks: each sums its own turns, and the driver adds up one row
    for each task.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = (rows.repartitionByRange("conv_id", "turn", "content")
            .sortWithinPartitions("conv_id", "turn", "content").drop("turn"))
    summed = settle(rows.mapInArrow(_summed, SUMMED), "turn_sums")
    markers = [row.asDict() for row in summed.where("marker").collect()]
    return settle(summed.where("NOT marker").mapInArrow(_prefix_keys(*_carried(markers)), PREFIX), "prefixes")


class Parentheses:
    """Balanced parentheses with the least excess of every block."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(opens), BLOCK)) if len(opens) else self.excess

    def findclose(self, at: int) -> int:
        """Where the parenthesis that opens at ``at`` closes: the first place with less excess."""
        goal, block = self.excess[at], at // BLOCK
        near = self.excess[at:(block + 1) * BLOCK] < goal
        if near.any():
            return at + int(near.argmax())
        step = block + 1
        while self.least[step] >= goal:
            step += 1
        return step * BLOCK + int((self.excess[step * BLOCK:(step + 1) * BLOCK] < goal).argmax())


class Shard:
    """The trie of neighbouring conversations, written as parentheses while they pass in order."""

    def __init__(self):
        self.opens, self.edges, self.stack, self.first = bytearray(), [], [], 0

    def add(self, conv_id: int, path: list[tuple]) -> None:
        """Close what the path leaves and open what it enters; the least member of an edge counts for it."""
        shared = 0
        while shared < min(len(path), len(self.stack)) and self.edges[self.stack[shared]][1] == path[shared]:
            shared += 1
        self.opens += b"\0" * (len(self.stack) - shared)
        del self.stack[shared:]
        for step in path[shared:]:
            self.stack.append(len(self.edges))
            self.edges.append([len(self.opens), step, self.stack[-2] if len(self.stack) > 1 else -1, False])
            self.opens.append(1)
        for at in reversed(self.stack):
            if self.edges[at][1][1] != conv_id:
                break
            self.edges[at][3] = True
        if len(self.edges) == len(self.stack):
            self.first = len(self.stack)

    def rows(self) -> list[dict]:
        """Each edge with the totals of its subtree as far as this shard counts for them."""
        if not self.edges:
            return []
        spine = set(range(self.first)) | set(self.stack)
        opens = np.frombuffer(bytes(self.opens) + b"\0" * len(self.stack), dtype=np.uint8) > 0
        tree = Parentheses(opens)
        leaf, saved = np.zeros(len(opens) + 1, np.int64), np.zeros(len(opens) + 1, np.int64)
        children = np.zeros(len(self.edges) + 1, np.int64)
        for at, (_, _, n, _, _, worth, ends), parent, own in self.edges:
            if own:
                leaf[at + 1] = ends == n and not opens[at + 1]
                saved[at + 1] = worth
                children[parent] += 1
        leaf, saved = np.cumsum(leaf), np.cumsum(saved)
        rows = []
        for k, (at, (top, first, n, bottom, before, _, ends), parent, _) in enumerate(self.edges):
            close = tree.findclose(at)
            rows.append({"first": first, "n": n, "top": top, "bottom": bottom, "before": before, "ends": ends,
                         "parent": self.edges[parent][1][1] if parent >= 0 else None,
                         "leaves": int(leaf[close] - leaf[at]), "saved": int(saved[close] - saved[at]),
                         "children": int(children[k]), "spine": k in spine})
        return rows


def _ends(key: tuple | None, members: list[int]) -> dict:
    """Conversations that end at one node: their digest if these are all, else a part of their list."""
    text = ",".join(map(str, members))
    row = {"first": key and key[1], "n": key and key[2]}
    if key and key[6] == len(members):
        return {**row, "digest": hashlib.sha256(text.encode()).hexdigest()}
    return {**row, "least": members[0], "members": text}


def _sharded(limit: int):
    fields = [f.split() for f in PARTS.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])

    def run(batches):
        shard, path, members = Shard(), None, []
        for batch in batches:
            steps = batch.column("path")
            flat = steps.flatten()
            tuples = list(zip(*(flat.field(name).to_pylist() for name in STEP)))
            cuts = np.concatenate([[0], np.cumsum(steps.value_lengths().to_numpy())]).tolist()
            out = []
            for conv_id, low, high in zip(batch.column("conv_id").to_pylist(), cuts, cuts[1:]):
                own = tuples[low:high]
                if members and (own != path or len(members) >= limit):
                    out.append(_ends(path[-1] if path else None, members))
                    members = []
                path = own
                members.append(conv_id)
                if len(shard.edges) >= limit:
                    out += shard.rows()
                    shard = Shard()
                shard.add(conv_id, own)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        last = [_ends(path[-1] if path else None, members)] if members else []
        yield pa.RecordBatch.from_pylist(shard.rows() + last, schema=schema)
    return run


def _digested(batches):
    """Digests of sorted lists that arrive in parts, a part at a time."""
    key, state = None, None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if state is None or key != (row["first"], row["n"]):
                if state is not None:
                    rows.append((*key, state.hexdigest()))
                key, state = (row["first"], row["n"]), hashlib.sha256(row["members"].encode())
            else:
                state.update(b"," + row["members"].encode())
        yield _digests(rows)
    yield _digests([(*key, state.hexdigest())] if state is not None else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["first", "n", "digest"])


def _paths(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges that each conversation passes, from the first turn on."""
    shared = nodes.where("n_convs > 1").select("low", "high", F.col("conv_id").alias("first"),
                                               F.col("n_convs").alias("n"), F.col("n_ends").alias("ends"))
    passed = prefixes.join(shared, ["low", "high"], "left").select(
        "conv_id", "depth", "before", "words", F.coalesce("first", "conv_id").alias("first"),
        F.coalesce("n", F.lit(1)).alias("n"), F.coalesce("ends", F.col("last").cast("long")).alias("ends"))
    edges = passed.groupBy("conv_id", "first", "n").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min("before").alias("before"),
        F.max(F.col("before") + F.col("words")).alias("after"), F.max("ends").alias("ends"))
    edges = edges.withColumn("saved", (F.col("n") - 1) * (F.col("after") - F.col("before")))
    return edges.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*STEP))).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_edges: int = SHARD_EDGES) -> DataFrame:
    """The nodes of the trie over ``turns(conv_id, turn, role, text)``, the textless root included.

    Turns are ordered by ``turn``, NULL first; turns of one conversation with
    an equal number follow each other in the order of a digest of their
    content.  NULL roles and texts count as empty, and rows without a
    ``conv_id`` are left out.  ``conversations(conv_id)`` may name further
    conversations, which have no turn.  Without any conversation there is no
    node.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that
    need storing once instead of once per member, summed over the subtree)
    and ``ends_sha256`` (digest of the members that end here).
    """
    prefixes = turn_prefixes(turns)
    nodes = settle(prefixes.groupBy("low", "high").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("last").cast("long")).alias("n_ends"), F.min("before").alias("before")), "trie_nodes")
    paths = _paths(prefixes, nodes)
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
                  .distinct().join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti"))
        paths = paths.unionByName(silent.select("conv_id", F.array().cast(paths.schema["path"].dataType).alias("path")))
    paths = settle(paths, "trie_paths")
    parts = settle(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_sharded(shard_edges), PARTS), "trie_shards")
    key = ["first", "n"]
    whole = [*key, "top", "bottom", "before", "ends", "parent", "leaves", "saved", "children"]
    spine = parts.where("spine").groupBy(*key).agg(
        *[F.max(c).alias(c) for c in whole[2:7]], *[F.sum(c).alias(c) for c in whole[7:]])
    edges = settle(parts.where("NOT spine").select(*whole).unionByName(spine.select(*whole)), "trie_edges")
    lists = (parts.where("members IS NOT NULL").select(*key, "least", "members")
             .repartition(*key).sortWithinPartitions(*key, "least"))
    digests = settle(parts.where("digest IS NOT NULL").select(*key, "digest").unionByName(
        lists.mapInArrow(_digested, "first long, n long, digest string")), "trie_ends")

    least, members = paths.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    below = edges.where("top = 1").agg(F.count(F.lit(1)), F.sum("leaves"), F.sum("saved")).first()
    silent_digest = digests.where("first IS NULL").agg(F.max("digest")).first()[0]
    root = turns.sparkSession.createDataFrame(
        [(least, 0, None, members, below[0], below[1] or 1, below[2] or 0, silent_digest or NOBODY)][:members], NODE)

    edges = edges.join(digests, key, "left").select(
        F.col("first").alias("conv_id"), F.col("n").alias("n_convs"), "top", "bottom", F.col("before").alias("start"),
        "parent", "leaves", "saved", "children", "digest")
    at_top, at_bottom = F.col("depth") == F.col("top"), F.col("depth") == F.col("bottom")
    parent = F.when(at_top, F.coalesce("parent", F.lit(least))).otherwise(F.col("conv_id"))
    below_root = nodes.join(edges, ["conv_id", "n_convs"]).select(
        "conv_id", "depth", parent.alias("parent_conv_id"),
        "n_convs", F.when(at_bottom, F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("before") - F.col("start"))).alias("saved_tokens"),
        F.when(at_bottom, F.coalesce("digest", F.lit(NOBODY))).otherwise(NOBODY).alias("ends_sha256"))
    return root.unionByName(below_root)
