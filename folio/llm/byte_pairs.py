"""Byte-level BPE as a lazily determinised transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbours are the encoding of their own bytes.  So the encoding of a prefix
ends in the one token that fits behind an earlier prefix's encoding.  The
transducer reads one byte at a time and keeps the places from which a
vocabulary token may still be growing, each with the token before it; these
are its states, worked out from the merge ranks when first met.  As soon as
no token is growing across the current place, everything before it is
final and emitted, after a lookahead bounded by tokens that overlap.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import array_pieces, held
from folio.session import ship_package

#: How a text is cut before merging: English contractions, words, numbers, other signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Worked-out transitions, neighbours and pieces to keep, each of about 200 bytes; beyond that they
#: are worked out anew.
KEEP = 300_000
#: Bytes of text that a worker encodes at a time.
STEP_BYTES = 2 << 20


class Transducer:
    """Encodes one piece of text at a time; ``ranks`` maps token bytes to ids in merge order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.none = max(self.tokens) + 1
        self.lengths = {i: len(t) for i, t in self.tokens.items()}
        # A tree of the vocabulary: (node, byte) to node, each node's token, whether it has children.
        self.children: dict[int, int] = {}
        self.token_at, self.grows = [self.none], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.grows[node] = True
                after = self.children.setdefault(node << 8 | byte, len(self.grows))
                if after == len(self.grows):
                    self.grows.append(False)
                    self.token_at.append(self.none)
                node = after
            self.token_at[node] = rank
        self.fits: dict[int, bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, self.none),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int, bool]] = {}

    def merged(self, data: bytes) -> list[int]:
        """Encoding by repeated merging of the lowest-ranked neighbours."""
        parts, rank_of = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        while len(parts) > 1:
            ranks = [rank_of(a + b, self.none) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == self.none:
                break
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def neighbours(self, a: int, b: int) -> bool:
        """Whether ``b`` may follow ``a``, or begin a piece if ``a`` is no token."""
        known = self.fits.get(a << 32 | b)
        if known is None:
            if len(self.fits) > KEEP:
                self.fits.clear()
            before = [] if a == self.none else [a]
            known = self.merged(self.tokens.get(a, b"") + self.tokens[b]) == [*before, b]
            self.fits[a << 32 | b] = known
        return known

    def _step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """Next state, last token of the encoding up to here, and whether that is final."""
        live, last = [], self.none
        for node, before in self.states[state]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if last == self.none != token and self.neighbours(before, token):
                last = token
            if self.grows[node]:
                live.append((node, before))
        after = (*live, (0, last))
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        step = self.steps[state << 8 | byte] = number, last, not live
        return step

    def _path(self, lasts: list[int]) -> list[int]:
        out, at = [], len(lasts)
        while at:
            out.append(lasts[at - 1])
            at -= self.lengths[out[-1]]
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.steps) > KEEP:
            self.reset()
        out, lasts, state, steps = [], [], 0, self.steps
        for byte in data:
            state, last, final = steps.get(state << 8 | byte) or self._step(state, byte)
            lasts.append(last)
            if final:
                out += self._path(lasts)
                lasts.clear()
        return out + self._path(lasts)


class Pieces(dict):
    """Piece of text to its ids as little-endian 32-bit integers, worked out when first met."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        out = np.array(self.transducer.encode(piece.encode()), dtype="<u4").tobytes()
        if len(piece) <= 64:
            if len(self) > KEEP:
                self.clear()
            self[piece] = out
        return out


def _codec(lines: bytes) -> Pieces:
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return Pieces(Transducer({base64.b64decode(token): int(rank) for token, rank in pairs}))


def ids_of(texts: list[str | None], known: Pieces) -> list[bytes]:
    cut = regex.compile(SPLIT)
    return [b"".join(map(known.__getitem__, cut.findall(text or ""))) for text in texts]


def decoded_text(ids: np.ndarray, tokens: dict[int, bytes], window: int = 4096) -> str:
    """Decode ids a window at a time; a character cut by a window's end waits for the next.

    Bytes that form no character become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    out = [machine.decode(b"".join(map(tokens.__getitem__, ids[at:at + window].tolist())))
           for at in range(0, len(ids), window)]
    return "".join(out) + machine.decode(b"", final=True)


def read_ranks(path: str | None = None) -> bytes:
    """The lines of a rank file (base64 token, rank); by default the one below TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as handle:
        return handle.read()


def _column_step(spark: SparkSession, ranks_path: str | None, kind: str,
                 step: Callable[[pa.Array, Pieces], pa.Array]) -> Callable[[Column], Column]:
    """A function of columns that runs ``step`` on bounded pieces, with one codec for each worker process."""
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf(kind)
    def run(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = held(_codec, ranks.value)
        for some in array_pieces(values, STEP_BYTES):
            yield step(some, known)

    return run


def _encode(texts: pa.Array, known: Pieces) -> pa.Array:
    return pa.array(ids_of(texts.to_pylist(), known), pa.binary())


def _decode(ids: pa.Array, known: Pieces) -> pa.Array:
    tokens = known.transducer.tokens
    return pa.array([decoded_text(np.frombuffer(i or b"", dtype="<u4"), tokens) for i in ids.to_pylist()],
                    pa.string())


def _encode_and_decode(texts: pa.Array, known: Pieces) -> pa.Array:
    ids = _encode(texts, known)
    return pa.StructArray.from_arrays([ids, _decode(ids, known)], ["ids", "decoded"])


def encode_texts(docs: DataFrame, text_column: str = "text", ids_column: str = "ids",
                 ranks_path: str | None = None) -> DataFrame:
    """``docs`` with a binary column of token ids, little-endian unsigned 32-bit integers.

    A NULL or empty text has no ids.  An existing column of that name is replaced.
    """
    encode = _column_step(docs.sparkSession, ranks_path, "binary", _encode)
    return docs.withColumn(ids_column, encode(F.col(text_column)))


def decode_ids(docs: DataFrame, ids_column: str = "ids", text_column: str = "decoded",
               ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the text that the ids of ``ids_column`` spell; NULL ids spell nothing."""
    decode = _column_step(docs.sparkSession, ranks_path, "string", _decode)
    return docs.withColumn(text_column, decode(F.col(ids_column)))


def round_trip(docs: DataFrame, text_column: str = "text", ids_column: str = "ids",
               decoded_column: str = "decoded", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with token ids and the text that these decode to, both from one pass over the texts.

    Existing columns of these names are replaced; ``decoded_column`` may be the text column itself.
    """
    both = _column_step(docs.sparkSession, ranks_path, "struct<ids: binary, decoded: string>",
                        _encode_and_decode)(F.col(text_column))
    return docs.withColumns({ids_column: both["ids"], decoded_column: both["decoded"]})


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
