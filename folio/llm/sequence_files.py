"""Token ids packed into equal-length sequences in Arrow files.

Each file holds record batches with a fixed-size list of token ids and one
of mask bits for every sequence, uncompressed, so any sequence of a
memory-mapped file is read without a copy.  Documents follow each other
without gaps; ``documents`` lists those that begin in a sequence and where.
Only a file's last sequence is padded, with its mask off.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import held, pieces
from folio.session import new_run_dir, ship_package
from folio.sinks.storage import arrow_filesystem, full_uri

LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a worker process keeps, of at most ``LONGEST`` letters; the first it meets, so all
#: frequent ones.
KEEP, LONGEST = 400_000, 64
FILE_FIELDS = "path string, part int, tokens long"
#: A tokenizer that cuts with this pattern never looks from letters to the signs behind them.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Letters and ASCII signs that no normalisation joins with one another; an apostrophe may join words.
LETTERS, SIGNS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]*"), r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
#: Units that are encoded as one text.
TOGETHER = 200


class WordIds(dict):
    """Ids of stretches of text without blanks or line ends, as the tokenizer gives them.

    The tokenizer drops white space and never looks across it, so a text's
    ids are those of its stretches one after the other.  New stretches keep
    coming, mostly known words with other signs, so they are put together
    from units where the tokenizer cuts there too.  Each unit then ends in
    the one token that closes a word, by which many encoded at once are told
    apart.
    """

    def __init__(self, tokenizer_json: str, kind: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind, self.others = np.dtype(kind), {}
        rules = json.loads(tokenizer_json)
        added = [token["content"] for token in rules.get("added_tokens") or []]
        suffix = rules["model"].get("end_of_word_suffix")
        cuts = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.closes = None
        if (suffix and cuts[0].get("pattern") == {"Regex": WORD_PATTERN}
                and not any(LETTERS.fullmatch(token.rstrip(SIGNS)) for token in added)):
            self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
            self.closes[[i for token, i in rules["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def __missing__(self, word: str) -> bytes:
        return self.others[word]

    def _keep(self, words: Iterable[str], ids: Iterable[bytes]) -> None:
        for word, own in zip(words, ids):
            target = self if len(self) < KEEP and len(word) <= LONGEST else self.others
            target[word] = own

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoding.ids, dtype=self.kind)
                for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_whole(self, words: list[str]) -> None:
        for at in range(0, len(words), 5000):
            some = words[at:at + 5000]
            self._keep(some, [ids.tobytes() for ids in self._encode(some)])

    def _learn_units(self, units: list[str]) -> None:
        groups = [units[at:at + TOGETHER] for at in range(0, len(units), TOGETHER)]
        for low in range(0, len(groups), 25):
            some = groups[low:low + 25]
            for group, ids in zip(some, self._encode([" ".join(group) for group in some])):
                ends = np.flatnonzero(self.closes[ids]) + 1
                if len(ends) != len(group):
                    self._learn_whole(group)
                    continue
                raw, size = ids.tobytes(), self.kind.itemsize
                cuts = [0, *(ends * size).tolist()]
                self._keep(group, [raw[start:end] for start, end in zip(cuts, cuts[1:])])

    def learn(self, words: set[str]) -> None:
        """Work out new words; long ones, and all once ``KEEP`` are known, last for one call only."""
        new, self.others = [w for w in words if w not in self], {}
        if self.closes is None:
            return self._learn_whole(new)
        heads = {word: word.rstrip(SIGNS) for word in new}
        self._learn_whole([word for word, head in heads.items() if not LETTERS.fullmatch(head)])
        cut = [word for word, head in heads.items() if LETTERS.fullmatch(head)]
        units = {heads[word] for word in cut} | {word[len(heads[word]):] for word in cut}
        self._learn_units([unit for unit in units if unit and unit not in self])
        self[""] = b""
        made = [word for word in cut if word != heads[word]]
        self._keep(made, [self[heads[word]] + self[word[len(heads[word]):]] for word in made])

    def of(self, texts: list[str | None], end: bytes) -> list[bytes]:
        cut = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.__getitem__, words)) + end for words in cut]


def _schema(kind: str, length: int) -> pa.Schema:
    starts = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(np.dtype(kind)), length)),
                      ("mask", pa.list_(pa.bool_(), length)), ("documents", starts)])


class SequenceWriter:
    """Appends documents to one file, keeping at most one batch of sequences in memory."""

    def __init__(self, sink, kind: str, length: int = LENGTH):
        self.kind, self.length, self.schema = np.dtype(kind), length, _schema(kind, length)
        self.out = pa.ipc.new_file(sink, self.schema)
        self.held, self.size, self.starts, self.tokens = [], 0, [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.starts.append((self.size, doc_id))
        self.held.append(ids)
        self.size += len(ids) // self.kind.itemsize
        self.tokens += len(ids) // self.kind.itemsize
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.size // self.length)

    def _write(self, sequences: int) -> None:
        flat = np.frombuffer(b"".join(self.held), dtype=self.kind)
        room = sequences * self.length
        used = min(len(flat), room)
        tokens = np.zeros(room, dtype=self.kind)
        tokens[:used] = flat[:used]
        at = np.array([s[0] for s in self.starts if s[0] < room], dtype=np.int64)
        names = pa.array([s[1] for s in self.starts[:len(at)]], pa.int64())
        begun = pa.StructArray.from_arrays([names, pa.array(at % self.length, pa.int32())], ["doc_id", "at"])
        cuts = pa.array(np.searchsorted(at, np.arange(sequences + 1) * self.length), pa.int32())
        for low in range(0, sequences, BATCH_SEQUENCES):
            n = min(BATCH_SEQUENCES, sequences - low)
            span = slice(low * self.length, (low + n) * self.length)
            self.out.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(tokens[span]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(span.start, span.stop) < used), self.length),
                pa.ListArray.from_arrays(cuts, begun).slice(low, n)], schema=self.schema))
        self.held = [flat[used:].tobytes()]
        self.size = len(flat) - used
        self.starts = [(s - room, name) for s, name in self.starts[len(at):]]

    def close(self) -> None:
        if self.size:
            self._write(-(-self.size // self.length))
        self.out.close()


class Sequences:
    """Random access to the sequences of one file; arrays are views of the mapped file."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))
        self.bounds = np.cumsum([0] + [self.file.get_batch(i).num_rows
                                       for i in range(self.file.num_record_batches)])

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a sequence, and which of them are real."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        at = int(np.searchsorted(self.bounds, index, side="right")) - 1
        batch, row = self.file.get_batch(at), index - self.bounds[at]
        tokens, mask = batch.column("tokens"), batch.column("mask")
        length = tokens.type.list_size
        return (tokens.values.slice(row * length, length).to_numpy(),
                mask.values.slice(row * length, length).to_numpy(zero_copy_only=False))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the one below TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as handle:
        return handle.read()


def _file_writer(folder: str, tokenizer, kind: str, end_id: int, length: int):
    def write(batches):
        from pyspark import TaskContext

        context = TaskContext.get()
        store, base = arrow_filesystem(folder)
        store.create_dir(base, recursive=True)
        part, name = context.partitionId(), f"part-{context.partitionId():05d}-{uuid.uuid4().hex}.arrow"
        known, end = held(WordIds, tokenizer.value, kind), np.array([end_id], dtype=kind).tobytes()
        writer = None
        for batch in pieces(batches, "text", 2 << 20):
            if writer is None:
                sink = store.open_output_stream(f"{base}/{name}")
                writer = SequenceWriter(sink, kind, length)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   known.of(batch.column("text").to_pylist(), end)):
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{name}"], "part": pa.array([part], pa.int32()), "tokens": [writer.tokens]})
    return write


def write_sequences(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID,
                    length: int = LENGTH) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into sequence files in ascending order of ``doc_id``.

    Returns the files that make up the result, ``(path, tokens, start)``,
    ``start`` counting the tokens in files before it; a retried task may
    leave others in the folder.  Every document ends with ``end_id``, so a
    NULL or empty text has that one token.  NULL ids come first; rows that
    share an id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = full_uri(spark, folder)
    tokenizer = read_tokenizer(tokenizer_path)
    vocabulary = json.loads(tokenizer)
    largest = max([end_id, *vocabulary["model"]["vocab"].values(),
                   *(t["id"] for t in vocabulary.get("added_tokens", []))])
    kind = "<u2" if largest < 1 << 16 else "<u4"
    files = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(_file_writer(folder, spark.sparkContext.broadcast(tokenizer), kind, end_id, length),
                         FILE_FIELDS).collect())
    rows, start = [], 0
    for file in sorted(files, key=lambda f: f["part"]):
        rows.append((file["path"], file["tokens"], start))
        start += file["tokens"]
    return spark.createDataFrame(rows, "path string, tokens long, start long")


def _read_documents(batches):
    for files in batches:
        for path, start in zip(files.column("path").to_pylist(), files.column("start").to_pylist()):
            store, inner = arrow_filesystem(path)
            with store.open_input_file(inner) as source:
                yield from _documents(pa.ipc.open_file(source), start)


def _documents(file, start: int):
    done, current = [], None
    for at in range(file.num_record_batches):
        batch = file.get_batch(at)
        length = batch.column("tokens").type.list_size
        tokens = batch.column("tokens").flatten().to_numpy()
        tokens = tokens[batch.column("mask").flatten().to_numpy(zero_copy_only=False)].astype("<u4")
        begun = batch.column("documents")
        places = np.repeat(np.arange(len(begun)), begun.value_lengths().to_numpy()) * length
        begun = begun.flatten()
        cuts = [*(places + begun.field("at").to_numpy()).tolist(), len(tokens)]
        if current is not None:
            current[2] += cuts[0]
            current[3] = zlib.crc32(tokens[:cuts[0]], current[3])
        for name, low, high in zip(begun.field("doc_id").to_pylist(), cuts, cuts[1:]):
            if current is not None:
                done.append(current)
                start += current[2]
            current = [name, start, high - low, zlib.crc32(tokens[low:high])]
        if len(done) > 10_000:
            yield _rows(done)
            done = []
    yield _rows(done + ([current] if current else []))


def _rows(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """What sequence files hold: each document's place, length and the checksum of its ids.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)
    count = max(files.count(), 1)
    return (files.select("path", "start").repartition(count, "path")
            .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as sequence files and list them as read back from the files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return read_documents(write_sequences(docs, new_run_dir(spark, "sequences")))
