"""Token ids as Parquet list columns that can be read selectively.

Documents are tokenized in parallel and stored in id order, or in the order
that they come in: one row per
document with its token ids, its length and its other columns.  Token ids are
dictionary-encoded, ids and positions delta-encoded; row groups are small and
pages carry an index, so a reader fetches only the columns, row groups and
pages that it needs.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.textbatch import Texts, per_document, sliced, span_hashes
from salesmart.session import new_output_dir

WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

_B = np.arange(256)
_LETTER = ((_B >= 65) & (_B <= 90)) | ((_B >= 97) & (_B <= 122))
_ASCII_OTHER = (_B < 128) & ~_LETTER
_SOLID = (_B < 128) & ~np.isin(_B, [0x20, *range(0x09, 0x0E)])
# Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
_PRINTED = ((_B >= 33) & (_B <= 126)) | ((_B >= 161) & (_B != 173))
_SPELLED = np.where(_PRINTED, _B, 255 + np.cumsum(~_PRINTED)).astype("<u4")


def _latin(data: np.ndarray) -> np.ndarray:
    """Marks the second byte of Latin letters such as e with an accent."""
    out = np.zeros(len(data), bool)
    out[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return out


def pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where a byte-level BPE tokenizer always cuts them.

    Such tokenizers first split a text into runs of letters, digits, other
    signs and white space, a single space going with the run after it, and
    never merge across a cut.  Cuts are certain (1) after a letter, before an
    ASCII character that isn't one; (2) before a space that something solid
    follows; (3) on both sides of a single line break between solid
    characters.  Only these are used, so each piece can be encoded alone.
    Returns the pieces' starts and, per document, the range of its pieces.
    """
    data = texts.data
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    latin = _latin(data)
    letter = _LETTER[data] | latin
    solid = _SOLID[data]
    next_solid = np.append(solid[1:] | (data[1:] == 0xC3), False)
    ends = texts.offsets[1:]
    next_solid[ends[ends > 0] - 1] = False
    cut = np.zeros(n + 1, bool)
    cut[1:n] = letter[:-1] & _ASCII_OTHER[data[1:]]
    cut[:n] |= (data == 0x20) & next_solid
    line = (data == 0x0A) & next_solid
    line[1:] &= solid[:-1] | latin[:-1]
    line[0] = False
    cut[:n] |= line
    cut[1:] |= line
    cut[texts.offsets] = True
    starts = np.flatnonzero(cut[:n])
    return starts, np.searchsorted(starts, texts.offsets)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids.

    Memory is bounded: the table of known pieces has a fixed number of slots,
    a newer piece replacing an older one, and the ids start afresh when they
    reach ``most`` pieces or 16 times as many ids.  Pieces are only cut for byte-level
    tokenizers that take texts as they are; with any other file, a text is one piece.

    Each text is closed by ``end_id`` unless that is None.  Special tokens
    spelled out in a text are recognised, or taken as plain text if ``plain``.
    """

    def __init__(self, tokenizer_file: str, end_id: int | None, plain: bool = False, slots: int = 1 << 21, most: int = 2_000_000):
        self.end_id, self.slots, self.most = end_id, slots, most
        self._load(tokenizer_file, plain)
        self._clear()

    def _load(self, tokenizer_file: str, plain: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content.encode() for t in added if not (plain and t.special)]
        self.bytewise = _cuts_bytewise(tokenizer_file)

    def _clear(self) -> None:
        self.known = np.zeros(self.slots, np.uint64)
        self.entry = np.zeros(self.slots, np.int64)
        self.first = np.zeros(1 << 16, np.int64)  # of each entry's ids in self.ids
        self.length = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 20, np.int32)
        self.entries = self.used = 0
        self._add([[] if self.end_id is None else [self.end_id]])

    def _add(self, encoded: list[list[int]]) -> np.ndarray:
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum()))
        while self.entries + len(lengths) > len(self.first):
            self.first, self.length = np.resize(self.first, 2 * len(self.first)), np.resize(self.length, 2 * len(self.length))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        new = np.arange(self.entries, self.entries + len(lengths))
        self.length[new] = lengths
        self.first[new] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used:self.used + len(flat)] = flat
        self.entries += len(lengths)
        self.used += len(flat)
        return new

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The starts of the texts' pieces, and per document the range of its pieces."""
        if self.bytewise:
            return pieces(texts)
        filled = np.diff(texts.offsets) > 0
        return texts.offsets[:-1][filled], np.concatenate(([0], np.cumsum(filled)))

    def _keys(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A number for each piece; those with equal numbers have the same ids."""
        return span_hashes(texts.prefix(), starts, ends)

    def _encode_pieces(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        """Pieces that are one word, with or without a space before it, go straight to the vocabulary's merges."""
        if not self.bytewise:
            return self._encode([texts.text(s, e) for s, e in zip(starts, ends)])
        data = texts.data
        other = np.concatenate(([0], np.cumsum(~(_LETTER[data] | (data == 0xC3) | _latin(data)))))
        word = (other[ends] - other[starts] == (data[starts] == 0x20)) & (ends - starts > (data[starts] == 0x20))
        spelled = _SPELLED[data].tobytes().decode("utf-32-le")
        tokenize = self.tokenizer.model.tokenize
        out: list = [[t.id for t in tokenize(spelled[s:e])] if w else None
                     for s, e, w in zip(starts.tolist(), ends.tolist(), word.tolist())]
        rest = np.flatnonzero(~word)
        for k, ids in zip(rest.tolist(), self._encode([texts.text(starts[k], ends[k]) for k in rest])):
            out[k] = ids
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All documents' ids, each closed by the end id if there is one, and n + 1 offsets."""
        if self.entries > self.most or self.used > 16 * self.most:
            self._clear()
        starts, ranges = self._cut(texts)
        ends = np.append(starts[1:], len(texts.data))
        keys = self._keys(texts, starts, ends)
        slot = (keys % np.uint64(self.slots)).astype(np.int64)
        found = self.entry[slot]
        missing = np.flatnonzero(self.known[slot] != keys)
        if len(missing):
            new, at, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            where = missing[at]
            added = self._add(self._encode_pieces(texts, starts[where], ends[where]))
            found[missing] = added[back]
            into = slot[where]
            self.known[into] = new
            held = self.known[into] == new  # several may have met in one slot: the last one has it
            self.entry[into[held]] = added[held]
        again = self._uncertain(texts, found, ranges)
        found = np.insert(found, ranges[1:], 0)  # entry 0 is the end id
        bounds = ranges + np.arange(len(ranges))
        lengths = self.length[found]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.first[found] - upto[:-1], lengths) + np.arange(upto[-1])]
        offsets = upto[bounds]
        return self._encode_whole(texts, again, ids, offsets) if len(again) else (ids, offsets)

    def _uncertain(self, texts: Texts, found: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Documents that can't be encoded in pieces: special tokens spelled out in a text are cut out first."""
        raw = texts.data.tobytes()
        if not self.bytewise or not any(s in raw for s in self.special):
            return np.zeros(0, np.int64)
        each = (raw[a:b] for a, b in zip(texts.offsets[:-1], texts.offsets[1:]))
        return np.flatnonzero([any(s in text for s in self.special) for text in each])

    def _encode_whole(self, texts: Texts, which: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the ids of some documents by those of their whole texts."""
        out = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        end = [] if self.end_id is None else [self.end_id]
        for k, found in zip(which, self._encode([texts.text(texts.offsets[k], texts.offsets[k + 1]) for k in which])):
            out[k] = np.array([*found, *end], np.int32)
        return np.concatenate(out), np.concatenate(([0], np.cumsum([len(x) for x in out])))


class SentencePieceEncoder(PieceEncoder):
    """The same for sentencepiece models, which write a space before each text themselves.

    Where no entry of the vocabulary goes on after a word's end, texts can be
    cut before each space that follows something else.  A document with a
    piece that the model's own clean-up changes is encoded whole.
    """

    def _load(self, tokenizer_file: str, plain: bool) -> None:
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_file=tokenizer_file)
        self.spelled = spelled_entries(tokenizer_file)
        names = map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size()))
        self.bytewise = not any("\u2581" in name.lstrip("\u2581") for name in names)
        self.changed: set[int] = set()

    def _clear(self) -> None:
        self.changed = set()
        super()._clear()

    def _cut(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not self.bytewise:
            return super()._cut(texts)
        space = texts.data == 0x20
        cut = np.zeros(len(texts.data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[texts.offsets] = True
        starts = np.flatnonzero(cut[:-1])
        return starts, np.searchsorted(starts, texts.offsets)

    def _keys(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A text's first piece gets one more space, so its ids differ from those of the same piece further on."""
        return super()._keys(texts, starts, ends) ^ np.isin(starts, texts.offsets).astype(np.uint64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)

    def _encode_pieces(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        within = ~np.isin(starts, texts.offsets)  # these begin with the space that the model adds to a text
        found = self._encode([texts.text(s, e) for s, e in zip(starts + within, ends)])
        if self.bytewise:
            raw, lead = texts.data.tobytes(), within.tolist()
            for k, (ids, s, e) in enumerate(zip(found, starts.tolist(), ends.tolist())):
                if b"".join([self.spelled[i] for i in ids]) != (raw[s:e] if lead[k] else b" " + raw[s:e]):
                    self.changed.add(self.entries + k)
        return found

    def _uncertain(self, texts: Texts, found: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        if not self.changed:
            return np.zeros(0, np.int64)
        return np.flatnonzero(per_document(np.isin(found, list(self.changed)), ranges))


def _cuts_bytewise(tokenizer_file: str) -> bool:
    """Whether a file's tokenizer splits texts as `pieces` expects and changes nothing before."""
    with open(tokenizer_file, encoding="utf-8") as f:
        form = json.load(f)
    split, model = form.get("pre_tokenizer") or {}, form["model"]
    return (not form.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))


def spelled_entries(tokenizer_file: str) -> list[bytes]:
    """The bytes that each entry of a byte-level or sentencepiece vocabulary stands for."""
    if tokenizer_file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=tokenizer_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
    from tokenizers import Tokenizer

    byte = {chr(c): b for b, c in enumerate(_SPELLED.tolist())}
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
    return out


_encoders: dict[tuple, PieceEncoder] = {}


def text_encoder(tokenizer_file: str, end_id: int | None = None, plain: bool = False, **memory: int) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task; files named ``.model`` are sentencepiece's."""
    key = tokenizer_file, end_id, plain
    if key not in _encoders:
        _encoders[key] = (SentencePieceEncoder if tokenizer_file.endswith(".model") else PieceEncoder)(*key, **memory)
    return _encoders[key]


def _tokenize(text: str, tokenizer_file: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer_file, end_id), 0
        for batch in batches:
            for rows, texts in sliced(batch, text):
                ids, offsets = encoder.encode(texts)
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                kept = [c for c in rows.schema.names if c != text]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(rows.schema.get_field_index(c)) for c in kept),
                     pa.array(before + offsets[:-1], pa.int64()), pa.array(np.diff(offsets), pa.int64()), tokens],
                    names=[*kept, "shard_start", "n_tokens", "tokens"])
                before += int(offsets[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text", sort: bool = True) -> None:
    """Tokenize ``docs`` and store them under ``path`` in ascending id order.

    Without ``sort``, each partition's rows keep their order, so a shuffled
    input stays shuffled.

    Written columns: the input's other columns, ``shard`` (number of the
    partition, by default a range of ids), ``shard_start`` (ids of all rows before it in its shard),
    ``n_tokens`` (with the end id) and ``tokens``.  A null or empty text is
    the end id alone; rows with equal ids are all stored, when sorted next
    to each other; null ids then come first.  Input columns with the names of written ones are
    left out.
    """
    own = {"shard", "shard_start", "n_tokens", "tokens"}
    rest = [c for c in docs.columns if c not in own | {text}]
    rows = docs.select(*rest, text)
    if sort:
        rows = rows.repartitionByRange(F.col(doc_id)).sortWithinPartitions(doc_id)
    schema = T.StructType([*(f for f in docs.schema if f.name in rest), T.StructField("shard_start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    (rows.mapInArrow(_tokenize(text, tokenizer_file, end_id), schema)
     .withColumn("shard", F.spark_partition_id())
     .write.options(**WRITER).parquet(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column(batch.schema.get_field_index("tokens"))
        offsets, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<u4", copy=False)
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        kept = [c for c in batch.schema.names if c != "tokens"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(crc, pa.int64())],
            names=[*kept, "ids_crc32"])


def token_index(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """Where each document's ids stand in the whole token stream, read from the stored files.

    Returns the id, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian 32-bit integers).
    """
    stored = spark.read.parquet(path)
    ends = stored.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("size"))
    # one row per written shard: the sums of a few thousand rows at most
    starts = ends.selectExpr("shard", "sum(size) OVER (ORDER BY shard) - size AS shard_offset")
    columns = stored.select(doc_id, "shard", "shard_start", "n_tokens", "tokens")
    schema = T.StructType([*columns.schema.fields[:-1], T.StructField("ids_crc32", T.LongType())])
    return (columns.mapInArrow(_checksums, schema)
            .join(F.broadcast(starts), "shard")
            .select(doc_id, (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Tokenize the ``documents`` table into token files and return their index."""
    path = out_dir or new_output_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file or tokenizer_path())
    return token_index(spark, path)
