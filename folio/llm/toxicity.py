"""Toxic spans by a linear-chain conditional random field.

Labels mark whole documents, so labelled tokens are derived first: words,
beginnings and endings of words that occur in toxic documents far more often
than chance allows.  A two-state chain (clean, toxic) with these features is
then trained on stretches around such tokens and on clean stretches.
Forward-backward marginals give each token's chance to be toxic; they add up
to a document's score and point to the offending places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import array_pieces, let_go, pieces
from folio.llm.near_duplicates import signature
from folio.llm.words import (SIGNS, hash_spans, positions, shingle_hashes, text_bytes, word_hashes,
                             word_spans)
from folio.session import ship_package

#: At most this many labelled documents are learned from, chosen by a hash of their id.
LABELLED_ROWS = 6000
#: Log-odds from which a feature may mark toxic tokens.
LEAST_ODDS = 2.0
STRETCH = 16
PREFIXES, SUFFIXES = (4, 5, 6), (4, 5)


@dataclass
class ToxicModel:
    features: np.ndarray      # sorted feature hashes
    weights: np.ndarray       # their weight for the toxic state
    bias: float               # weight of the toxic state at every token
    moves: np.ndarray         # 2 x 2 weights of neighbouring states
    scale: tuple[float, float]  # document score: logistic(a + b * log1p(evidence))


def token_features(texts: pa.Array):
    """Token spans, feature hashes (one row per token), each text's token bounds, and the bytes."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_spans(raw, bounds, SIGNS)
    with np.errstate(over="ignore"):
        columns = [hash_spans(raw, starts, ends)]
        columns += [hash_spans(raw, starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in PREFIXES]
        columns += [hash_spans(raw, np.maximum(ends - k, starts), ends) + np.uint64(64 + k) for k in SUFFIXES]
    features = np.stack(columns, axis=1) if len(starts) else np.zeros((0, len(columns)), np.uint64)
    return starts, ends, features, np.searchsorted(starts, bounds), raw, bounds


def _without_near_copies(texts: list[str]) -> list[str]:
    """One text of each group whose signatures agree in half their values."""
    kept, seen = [], []
    for text in texts:
        shingles, _ = shingle_hashes(*word_hashes(pa.array([text])), 5)
        marks = signature(shingles) if len(shingles) else None
        if marks is not None and seen and (np.array(seen) == marks).mean(axis=1).max() >= 0.5:
            continue
        if marks is not None:
            seen.append(marks)
            kept.append(text)
    return kept


def _document_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many texts have each feature."""
    found = []
    for at in range(0, len(texts), 100):
        _, _, features, bounds, _, _ = token_features(pa.array(texts[at:at + 100]))
        found += [np.unique(features[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)


def _telling_features(toxic: list[str], clean: list[str]) -> np.ndarray:
    """Features whose log-likelihood ratio is so high that chance gives less than one among all tested."""
    names, a = _document_counts(toxic)
    a, names = a[a >= 3].astype(float), names[a >= 3]
    others, counts = _document_counts(clean)
    at = np.minimum(np.searchsorted(others, names), max(len(others) - 1, 0))
    b = np.where(others[at] == names, counts[at], 0).astype(float) if len(others) else np.zeros(len(names))
    n, m = max(len(toxic), 1), max(len(clean), 1)
    odds = np.log((a + 0.5) / (n + 1)) - np.log((b + 0.5) / (m + 1))
    share = n / (n + m)
    evidence = a * np.log(a / ((a + b) * share)) + b * np.log(np.maximum(b, 1e-9) / ((a + b) * (1 - share)))
    return names[(odds >= LEAST_ODDS) & (evidence >= np.log(max(len(names), 2)))]


def _marginals(scores: np.ndarray, steps: np.ndarray, real: np.ndarray, last: np.ndarray) -> tuple:
    """Forward-backward over rows of chains, in probabilities scaled at every token.

    ``scores[r, t]`` is the toxic state's emission weight, ``steps[r, t]`` the
    2 x 2 factor leading to token t, ``last`` the factor after the last one.
    Returns each token's chance to be toxic and, for t > 0, of each pair of states.
    """
    rows, length = scores.shape
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    emit[~real] = 1.0
    ahead, back = np.empty((rows, length, 2)), np.empty((rows, length, 2))
    state = np.tile([1.0, 0.0], (rows, 1))
    for t in range(length):
        moved = np.einsum("ri,rij->rj", state, steps[:, t]) * emit[:, t]
        state = np.where(real[:, t, None], moved / moved.sum(axis=1, keepdims=True), state)
        ahead[:, t] = state
    state = last
    for t in range(length - 1, -1, -1):
        back[:, t] = state
        moved = np.einsum("rij,rj->ri", steps[:, t], emit[:, t] * state)
        state = np.where(real[:, t, None], moved / moved.sum(axis=1, keepdims=True), state)
    both = ahead * back
    toxic = np.where(real, both[:, :, 1] / both.sum(axis=2), 0.0)
    pairs = ahead[:, :-1, :, None] * steps[:, 1:] * (emit[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return toxic, pairs


def _stretches(texts: list[str], known: np.ndarray, toxic: bool) -> tuple[np.ndarray, np.ndarray]:
    """Training chains: feature positions and token labels of stretches of ``STRETCH`` tokens."""
    chains, labels = [], []
    for at in range(0, len(texts), 100):
        _, _, features, bounds, _, _ = token_features(pa.array(texts[at:at + 100]))
        where = positions(features, known)
        marked = (where < len(known)).any(axis=1)
        for a, b in zip(bounds[:-1], bounds[1:]):
            for start in range(a, b - STRETCH + 1, STRETCH):
                if marked[start:start + STRETCH].any() or start == a:
                    chains.append(where[start:start + STRETCH])
                    labels.append(marked[start:start + STRETCH] & toxic)
    if not chains:
        return np.zeros((0, STRETCH, 1 + len(PREFIXES) + len(SUFFIXES)), int), np.zeros((0, STRETCH), bool)
    return np.array(chains), np.array(labels)


def _steps(moves: np.ndarray, gaps: np.ndarray, bias: float) -> np.ndarray:
    """Factor from one token to the next with ``gaps`` tokens between that have no feature."""
    move = np.exp(moves)
    plain = move * np.array([1.0, np.exp(bias)])
    plain = plain / np.linalg.eigvals(plain).real.max()
    out = np.tile(move, (*gaps.shape, 1, 1))
    power, rest = plain, gaps.copy()
    while rest.any():
        odd = (rest & 1).astype(bool)
        out[odd] = power @ out[odd]
        power, rest = power @ power, rest >> 1
    return out


def evidence(batch_features, model: ToxicModel):
    """For each text the toxic evidence ``-sum(log(1 - p))``, and the tokens with features and their p.

    Tokens without a known feature all act alike, so the chain jumps over
    each run of them with a matrix power; the result is that of the whole chain.
    """
    _, _, features, bounds, _, _ = batch_features
    where = positions(features, model.features)
    active = np.flatnonzero((where < len(model.features)).any(axis=1))
    total, chance = np.zeros(len(bounds) - 1), np.zeros(len(active))
    if not len(active):
        return total, active, chance
    weights = np.append(model.weights, 0.0)
    scores = weights[where[active]].sum(axis=1) + model.bias
    owner = np.searchsorted(bounds, active, side="right") - 1
    counts = np.bincount(owner, minlength=len(total))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(active)) - firsts[owner]
    before = np.where(place == 0, active - bounds[owner], active - np.roll(active, 1) - 1)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    at = 0
    while at < len(order):
        width = counts[order[at]]
        some = order[at:at + max(1, 200_000 // width)]
        at += len(some)
        grid = firsts[some][:, None] + np.arange(width)
        real = np.arange(width) < counts[some][:, None]
        grid = np.where(real, grid, 0)
        after = bounds[some + 1] - active[firsts[some + 1] - 1] - 1
        last = _steps(model.moves, after, model.bias) @ np.ones(2)
        toxic, _ = _marginals(np.where(real, scores[grid], 0.0),
                              _steps(model.moves, np.where(real, before[grid], 0), model.bias), real, last)
        chance[grid[real]] = toxic[real]
        total[some] = -np.log1p(-np.minimum(toxic, 1 - 1e-12)).sum(axis=1)
    return total, active, chance


def fit(toxic: list[str], clean: list[str], rounds: int = 150) -> ToxicModel:
    """Train the chain on whole texts known to be toxic or clean (gradient ascent with momentum)."""
    known = _telling_features(_without_near_copies(toxic), clean)
    chains, labels = zip(_stretches(toxic, known, True), _stretches(clean, known, False))
    chains, labels = np.concatenate(chains), np.concatenate(labels)
    weights, bias, moves = np.zeros(len(known) + 1), -3.0, np.zeros((2, 2))
    n, real = max(len(chains), 1), np.ones(labels.shape, dtype=bool)
    states = labels.astype(int)
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (states[:, :-1].ravel(), states[:, 1:].ravel()), 1.0)
    uses = np.maximum(np.bincount(chains.ravel(), minlength=len(known) + 1), 1.0)
    for _ in range(rounds if len(chains) else 0):
        scores = weights[chains].sum(axis=2) + bias
        chance, pairs = _marginals(scores, np.tile(np.exp(moves), (*scores.shape, 1, 1)), real,
                                   np.ones((len(scores), 2)))
        wrong = labels - chance
        step = np.bincount(chains.ravel(), np.repeat(wrong.ravel(), chains.shape[2]), len(known) + 1)
        weights += 1.5 * step / uses - 0.002 * weights
        weights[-1] = 0.0
        bias += 2.0 * wrong.mean()
        moves += 0.5 * (seen_moves - pairs.sum(axis=(0, 1))) / (n * STRETCH)
    model = ToxicModel(known, weights[:-1], float(bias), moves, (0.0, 1.0))
    grown = [np.log1p(evidence(token_features(pa.array(texts[at:at + 100])), model)[0])
             for texts in (toxic, clean) for at in range(0, len(texts), 100)]
    x = np.concatenate([np.zeros(0), *grown])
    y = np.arange(len(x)) < len(toxic)
    a, b = -2.0, 4.0
    for _ in range(2000 if len(x) else 0):
        wrong = y - 1 / (1 + np.exp(-(a + b * x)))
        a, b = a + 2.0 * wrong.mean(), max(b + 2.0 * (wrong * x).mean() - 1e-4 * b, 0.1)
    model.scale = (float(a), float(b))
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> ToxicModel:
    """Learn from at most ``max_rows`` documents of ``labels(doc_id, toxic)``; NULL labels are skipped."""
    ship_package(docs.sparkSession)
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    texts, marks = rows.column("text").to_pylist(), rows.column("toxic").to_pylist()
    return fit(sorted({t for t, m in zip(texts, marks) if m and t}),
               sorted({t for t, m in zip(texts, marks) if not m and t}))


def _document_score(total: np.ndarray, model: ToxicModel) -> np.ndarray:
    return 1 / (1 + np.exp(-(model.scale[0] + model.scale[1] * np.log1p(total))))


def _scored(model: ToxicModel, text_column: str):
    def run(batches):
        for batch in pieces(batches, text_column, 4 << 20):
            found = token_features(batch.column(text_column))
            total, active, chance = evidence(found, model)
            starts, ends, _, bounds, raw, text_bounds = found
            score = _document_score(total, model)
            marked = chance >= 0.5
            active, chance = active[marked], chance[marked]
            letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]) if len(active) else None
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            owner = np.searchsorted(bounds, active, side="right") - 1
            for own, token, p in zip(owner.tolist(), active.tolist(), chance.tolist()):
                base = letters[text_bounds[own]]
                spans[own].append({"start": int(letters[starts[token]] - base),
                                   "end": int(letters[ends[token]] - base), "chance": p})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(spans, kind)],
                                             names=[*batch.schema.names, "toxicity", "toxic_spans"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (character offsets and chances).

    A NULL or empty text has no spans and the lowest score.  Existing columns
    of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity", "toxic_spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_scored(model, text_column), fields + ", toxicity double, "
                           "toxic_spans array<struct<start: int, end: int, chance: double>>")


def toxicity_of(text: Column, model: ToxicModel) -> Column:
    """Toxicity (0 to 1) of a text column; only the text goes to Python and only the score comes back.

    A NULL or empty text has the lowest score.
    """
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        let_go()
        for some in array_pieces(texts, 1 << 20):
            yield pa.array(_document_score(evidence(token_features(some), model)[0], model))

    return score(text)


def drop_toxic_documents(docs: DataFrame, model: ToxicModel, text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores below 0.5, with all their columns as they were."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity_of(F.col(text_column), model) < 0.5)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for measuring and never learned from: one in five."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one labelled document in five is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.where(~held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
