"""Hidden Markov language model over whole documents.

Baum-Welch passes run over every training document; each task adds up its
expected counts and Spark adds them over all partitions.  The model emits
symbols: each of the most frequent words is one, the others share a symbol
with words of the same ending, and a word's share within its symbol comes
from its count in the whole corpus.  A text's exact likelihood is the scaled
forward recursion over its symbols times those shares.  Each symbol shared
by words keeps room for one unseen word, so the outcomes add up to one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import pieces
from folio.llm.words import hash_spans, text_bytes, word_spans
from folio.session import settle, ship_package

STATES = 8
#: Words with a symbol of their own, and symbols shared by the rest.
OWN_SYMBOLS, SHARED_SYMBOLS = 4096, 1024
#: Words whose counts go to every executor (16 bytes each); rarer ones are joined.
FREQUENT = 200_000
#: Documents that a starting point is trained on before the passes over all of them.
START_DOCUMENTS, START_PASSES, PASSES = 1500, 12, 3
STRETCH = 256
END = np.uint64(1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, their endings' symbols, and the bounds."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_spans(raw, bounds)
    with np.errstate(over="ignore"):
        words = hash_spans(raw, starts, ends)
        endings = hash_spans(raw, np.maximum(starts, ends - 3), ends) % np.uint64(SHARED_SYMBOLS)
    cuts = np.searchsorted(starts, bounds)
    words = np.insert(words, cuts[1:], END)
    endings = np.insert(endings, cuts[1:], 0).astype(np.int64)
    return words, endings, cuts + np.arange(len(cuts))


def _count_words(batches):
    for batch in pieces(batches, "text"):
        words, endings, _ = _tokens(batch.column("text"))
        names, first, counts = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(endings[first], pa.int32()), pa.array(counts, pa.int64())],
            names=["word", "ending", "n"])


class Vocabulary:
    """Counts of the most frequent words, and totals of all."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, kinds: int, shared: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        rank = np.empty(len(words), dtype=np.int64)
        rank[order] = np.arange(len(words))
        self.symbols = np.full(len(words), -1, dtype=np.int64)
        self.symbols[rank[:OWN_SYMBOLS]] = np.arange(min(OWN_SYMBOLS, len(words)))
        self.tokens, self.kinds = tokens, kinds
        self.shared = shared    # occurrences, distinct words and one unseen word of each shared symbol
        self.base = np.log10(tokens + kinds + 1.0)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Index of each word among the frequent ones, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)


def _coder(shared_vocabulary):
    def code(batches):
        vocabulary: Vocabulary = shared_vocabulary.value
        for batch in pieces(batches, "text"):
            words, endings, bounds = _tokens(batch.column("text"))
            at = vocabulary.find(words)
            known = at >= 0
            counts = np.where(known, vocabulary.counts[at] if len(vocabulary.counts) else 0, 0)
            own = np.where(known, vocabulary.symbols[at] if len(vocabulary.counts) else -1, -1)
            symbols = np.where(own >= 0, own, OWN_SYMBOLS + endings).astype("<u2")
            base = np.where(known, np.log10(counts + 1.0) - vocabulary.base, 0.0)
            share = np.where(known & (own < 0), np.log10((counts + 1.0) / vocabulary.shared[endings]), 0.0)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (known, base, share)]
            rare = np.flatnonzero(~known)
            cuts = pa.array(np.searchsorted(rare, bounds), pa.int32())
            tail = pa.StructArray.from_arrays([pa.array(words[rare].view(np.int64)),
                                               pa.array(endings[rare], pa.int32())], ["word", "ending"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array([symbols[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                 pa.array(np.diff(sums[0][bounds]), pa.int64()), pa.array(np.diff(sums[1][bounds])),
                 pa.array(np.diff(sums[2][bounds])), pa.ListArray.from_arrays(cuts, tail)],
                names=["id", "held_out", "n_tokens", "symbols", "known", "base", "share", "rare"])
    return code


CODED = ("id long, held_out boolean, n_tokens long, symbols binary, known long, base double, share double, "
         "rare array<struct<word: long, ending: int>>")


class Chains:
    """Documents cut into stretches that are computed side by side, longest first."""

    def __init__(self, documents: list[np.ndarray]):
        self.flat = np.concatenate(documents).astype(np.int64)
        lengths = np.array([len(d) for d in documents])
        parts = -(-lengths // STRETCH)
        self.documents = len(documents)
        owner = np.repeat(np.arange(len(documents)), parts)
        index = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(np.cumsum(lengths) - lengths, parts) + index * STRETCH
        length = np.minimum(np.repeat(lengths, parts) - index * STRETCH, STRETCH)
        order = np.argsort(-length, kind="stable")
        self.owner, self.index, self.first = owner[order], index[order], first[order]
        self.active = np.searchsorted(-length[order], -np.arange(STRETCH), side="left")
        self.steps = int(length.max())
        self.turns = [np.flatnonzero(self.index == j) for j in range(int(parts.max()))]

    def products(self, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each stretch, the scaled matrix that carries the state across it, and the scale's logarithm."""
        states = len(move)
        across = np.tile(np.eye(states, dtype=move.dtype), (len(self.first), 1, 1))
        scale = np.zeros(len(self.first))
        for t in range(self.steps):
            n = self.active[t]
            now = (across[:n].reshape(-1, states) @ move).reshape(n, states, states)
            now *= emit[self.flat[self.first[:n] + t]][:, None, :]
            total = now.sum(axis=(1, 2))
            across[:n] = now / total[:, None, None]
            scale[:n] += np.log(total)
        return across, scale

    def forward(self, model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood of each document, each stretch's starting state, and the matrices."""
        start, move, emit = model
        across, scale = self.products(move, emit)
        state = np.tile(start, (self.documents, 1))
        begin = np.empty((len(self.first), len(start)), dtype=start.dtype)
        likelihood = np.zeros(self.documents)
        for some in self.turns:
            own = self.owner[some]
            begin[some] = state[own]
            now = np.einsum("ri,rij->rj", state[own], across[some])
            total = now.sum(axis=1)
            state[own] = now / total[:, None]
            likelihood[own] += np.log(total) + scale[some]
        return likelihood, begin, across

    def expected(self, model, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves and emissions, given the texts."""
        start, move, emit = model
        _, begin, across = self.forward(model)
        finish, state = np.empty_like(begin), np.ones((self.documents, len(start)), dtype=start.dtype)
        for some in reversed(self.turns):
            own = self.owner[some]
            finish[some] = state[own]
            now = np.einsum("rij,rj->ri", across[some], state[own])
            state[own] = now / now.sum(axis=1, keepdims=True)
        first = start * state
        first = (first / first.sum(axis=1, keepdims=True)).sum(axis=0)
        ahead = [begin]
        for t in range(self.steps):
            n = self.active[t]
            now = (ahead[-1][:n] @ move) * emit[self.flat[self.first[:n] + t]]
            ahead.append(now / now.sum(axis=1, keepdims=True))
        moves, seen, chances, back = np.zeros_like(move), [], [], finish
        for t in range(self.steps - 1, -1, -1):
            n = self.active[t]
            own = self.flat[self.first[:n] + t]
            seen.append(own)
            both = ahead[t + 1] * back[:n]
            chances.append(both / both.sum(axis=1, keepdims=True))
            coming = emit[own] * back[:n]
            earlier = coming @ move.T
            total = (ahead[t][:n] * earlier).sum(axis=1, keepdims=True)
            moves += move * ((ahead[t][:n] / total).T @ coming)
            back[:n] = earlier / earlier.sum(axis=1, keepdims=True)
        seen, chances = np.concatenate(seen), np.concatenate(chances)
        emitted = np.stack([np.bincount(seen, chances[:, k], symbols) for k in range(len(start))], axis=1)
        return first, moves, emitted


def _chains(columns: list[bytes], tokens: int = 250_000):
    """Documents in groups of about so many tokens, with the rows they come from."""
    group, rows, size = [], [], 0
    for row, raw in enumerate(columns):
        group.append(np.frombuffer(raw, dtype="<u2"))
        rows.append(row)
        size += len(group[-1])
        if size >= tokens:
            yield rows, Chains(group)
            group, rows, size = [], [], 0
    if group:
        yield rows, Chains(group)


SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS


def _estimated(first: np.ndarray, moves: np.ndarray, emitted: np.ndarray):
    """Model of expected counts, smoothed a little towards the symbols' overall shares."""
    overall = emitted.sum(axis=1) + 0.01
    emit = emitted + 2.0 * (overall / overall.sum())[:, None] + 1e-12
    start, moves = first + 0.1, moves + 0.1
    return start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)


def _starting_point(documents: list[bytes]):
    """Baum-Welch on a few documents, from states that differ at random and seldom change."""
    pick = np.random.default_rng(7)
    counts = np.bincount(np.concatenate([np.frombuffer(d, dtype="<u2") for d in documents] or
                                        [np.zeros(0, np.int64)]), minlength=SYMBOLS).astype(float)
    model = _estimated(np.ones(STATES), np.eye(STATES) * 500 + 1,
                       counts[:, None] * pick.gamma(2.0, size=(SYMBOLS, STATES)))
    for _ in range(START_PASSES if documents else 0):
        sums = None
        for _, chains in _chains(documents):
            found = chains.expected(model, SYMBOLS)
            sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
        model = _estimated(*sums)
    return model


def _expected_rows(shared_model):
    """One row for each symbol, then one for each state's moves, then one for the first states."""
    def run(batches):
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        model = tuple(part.astype(np.float32) for part in shared_model.value)  # enough for expected counts
        for batch in pieces(batches, "symbols"):
            for _, chains in _chains(batch.column("symbols").to_pylist()):
                first, moves, emitted = chains.expected(model, SYMBOLS)
                total += np.concatenate([emitted, moves, first[None]])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *map(pa.array, total[rows].T.copy())],
                                         names=["row", *(f"s{k}" for k in range(STATES))])
    return run


def _likelihoods(shared_model):
    def run(batches):
        for batch in pieces(batches, "symbols"):
            out = np.zeros(batch.num_rows)
            for rows, chains in _chains(batch.column("symbols").to_pylist()):
                out[rows] = chains.forward(shared_model.value)[0] / np.log(10)
            kept = [c for c in batch.schema.names if c != "symbols"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(out)],
                                             names=[*kept, "likelihood"])
    return run


def _learn_vocabulary(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    words = settle(texts.mapInArrow(_count_words, "word long, ending int, n long")
                   .groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")), "words")
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    names = top.column("word").to_numpy().view(np.uint64)
    counts = top.column("n").to_numpy()
    total = words.agg(F.sum("n"), F.count("*")).first()
    own = top.slice(0, OWN_SYMBOLS)
    shared = np.ones(SHARED_SYMBOLS)
    for row in words.groupBy("ending").agg((F.sum("n") + F.count("*")).alias("n")).collect():
        shared[row["ending"]] += row["n"]
    np.subtract.at(shared, own.column("ending").to_numpy(), own.column("n").to_numpy() + 1.0)
    return words, Vocabulary(names, counts, total[0] or 0, total[1], shared)


def score_documents(docs: DataFrame, passes: int = PASSES) -> DataFrame:
    """Log10 probability of every text of ``docs(id, text, held_out)``, learned from those not held out.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``.  Tokens are words and one end for each text; a NULL or empty
    text is just an end.  ``base_score`` is that of single-word counts with
    one added.  Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words, vocabulary = _learn_vocabulary(docs.where("NOT held_out").select("text"))
    coded = settle(docs.select("id", "text", "held_out").mapInArrow(
        _coder(spark.sparkContext.broadcast(vocabulary)), CODED)
        .withColumn("row", F.monotonically_increasing_id()), "coded_texts")
    training = coded.where("NOT held_out").select("symbols", "row")
    chosen = training.orderBy(F.xxhash64("row")).limit(START_DOCUMENTS).select("symbols").toArrow()
    model = _starting_point(chosen.column("symbols").to_pylist())
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(passes):
        sums = (training.select("symbols")
                .mapInArrow(_expected_rows(spark.sparkContext.broadcast(model)),
                            "row int, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        total[sums.column("row").to_numpy()] = np.stack([sums.column(c).to_numpy() for c in columns], axis=1)
        model = _estimated(total[-1], total[SYMBOLS:-1], total[:SYMBOLS])

    room = spark.createDataFrame([(k, float(v)) for k, v in enumerate(vocabulary.shared)], "ending int, room double")
    rare = (coded.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
            .join(words.select("word", "n"), "word", "left").join(F.broadcast(room), "ending")
            .groupBy("row").agg(
                F.count("n").alias("rare_known"),
                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0) - F.lit(float(vocabulary.base))).alias("rare_base"),
                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1.0) / F.col("room"))).alias("rare_share")))
    scored = coded.drop("rare").mapInArrow(
        _likelihoods(spark.sparkContext.broadcast(model)),
        "id long, held_out boolean, n_tokens long, known long, base double, share double, row long, likelihood double")
    none = F.lit(0.0)
    return scored.join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("likelihood") + F.col("share") + F.coalesce("rare_share", none)).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; one in seven is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs.select(F.col("doc_id").alias("id"), "text", held_out.alias("held_out"))) \
        .withColumnRenamed("id", "doc_id")
