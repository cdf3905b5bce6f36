"""Packing of tokenised documents into training sequences by bounded-space online best-fit."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from statemint.session import materialize

SEPARATOR = np.zeros(1, "<u4").tobytes()
# How the tokenizer cuts normalised text, and how its vocabulary spells bytes:
# printable ones as themselves, the others as the characters from 256 on.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLING = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))}
# Words, and pieces of words, that one process remembers in each of two generations. Long ones hardly recur.
_KNOWN_WORDS = 1 << 18
_KNOWN_PIECES = 1 << 17
_LONGEST_KNOWN = 64
# About as many pieces of open sequences as one task packs again.
REPACKED_AT_ONCE = 1 << 20


class _Known(dict):
    """Token ids, as little-endian bytes, of the parts of text met lately. Those that recur stay; memory is bounded."""

    def __init__(self, most: int):
        self.most = most
        self.older: dict[str | bytes, bytes] = {}

    def __missing__(self, part: str | bytes) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self.ids(part)
        if len(part) <= _LONGEST_KNOWN:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids


class _Pieces(_Known):
    """The pieces that the model encodes one by one."""

    def __init__(self, model):
        super().__init__(_KNOWN_PIECES)
        self.model = model

    def ids(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(_SPELLING)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(spelled)])


class WordEncoder(_Known):
    """The words between ASCII white space.

    The tokenizer drops white space and never joins across it, so a text's ids are
    its words' ids in a row.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__(_KNOWN_WORDS)
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.pieces = _Pieces(self.tokenizer.model)

    def ids(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # Python's own functions are quicker, and agree on Latin letters.
        text = unicodedata.normalize("NFC", text).lower() if max(text) < "\u0250" else self.normalize(text)
        return self.pieces[text] if text.isalpha() else b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process, so that later tasks know the words of earlier ones."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


class BestFit:
    """Open sequences by free space. A bitset names the free spaces at hand; beyond `most_open`, the fullest sequence closes.

    `closed` gathers the sequences that take nothing more, for the caller to empty.
    """

    def __init__(self, size: int, most_open: int, first: int):
        self.size, self.most_open, self.next = size, most_open, first
        self.spaces, self.open, self.by_space = 0, 0, [[] for _ in range(size + 1)]
        self.closed: list[int] = []

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece: in the open sequence with the least room that suffices, else in a new one."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.next
            self.next += 1
        if space > length:
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
            if self.open > self.most_open:
                self.closed.append(self._take((self.spaces & -self.spaces).bit_length() - 1))
        else:
            self.closed.append(sequence)
        return sequence, self.size - space


def _pack(definition: str, size: int, most_open: int, kind: pa.DataType):
    types = [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def rows(pieces: list[tuple], is_open: bool) -> pa.RecordBatch:
        columns = zip(*pieces, strict=True) if pieces else [()] * len(types)
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), pa.array([is_open] * len(pieces), pa.bool_())],
                                          ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "is_open"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        bins = BestFit(size, most_open, TaskContext.get().partitionId() << 40)
        held: dict[int, list[tuple]] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                pieces = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + SEPARATOR
                    pieces += [(doc_id, k, k * size, ids[start : start + 4 * size]) for k, start in enumerate(range(0, len(ids), 4 * size))]
                pieces.sort(key=lambda piece: -len(piece[3]))
                for doc_id, k, start, ids in pieces:
                    sequence, offset = bins.place(len(ids) // 4)
                    held.setdefault(sequence, []).append((doc_id, k, start, len(ids) // 4, ids, sequence, offset))
                yield rows([piece for sequence in bins.closed for piece in held.pop(sequence)], False)
                bins.closed.clear()
        yield rows([piece for pieces in held.values() for piece in pieces], True)
    return pack


def _repack(size: int):
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Negative numbers, since the first tasks number their sequences from 0 up. A task gets a bounded number of pieces, so none need close early.
        bins = BestFit(size, 2 * REPACKED_AT_ONCE, -(TaskContext.get().partitionId() + 1) << 40)
        for batch in batches:
            placed = [bins.place(length) for length in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["old_id"], batch["old_offset"], *(pa.array(x, pa.int64()) for x in zip(*placed, strict=True))],
                                             ["old_id", "old_offset", "new_id", "new_offset"])
    return repack


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, most_open: int = 1024) -> DataFrame:
    """Token sequences of at most `size` tokens, packed from whole documents.

    A document is its token ids and then id 0; only longer documents are cut, into
    pieces of `size`. Each task fills sequences of its own and keeps a fixed
    number open. The pieces of those still open at its end are packed again with those
    of other tasks, longest first, so the number of tasks hardly changes the number of sequences.
    Returns one row for each piece: doc_id, piece (from 0), start
    (the document's ids before it), length, ids (little-endian unsigned 32-bit),
    sequence_id and offset (the piece's place in its sequence). A null or empty
    text is a single 0; repeated rows are packed as often as they occur. Other
    columns are ignored. `tokenizer` is the path of a word-level BPE definition
    that drops white space, by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    doc_id = docs.schema["doc_id"]
    packed = materialize(docs.select("doc_id", "text").mapInArrow(
        _pack(definition, size, most_open, to_arrow_type(doc_id.dataType)),
        f"doc_id {doc_id.dataType.simpleString()}, piece int, start long, length long, ids binary, sequence_id long, offset long, is_open boolean"))
    # Lengths and places alone, of at most `most_open` sequences from each task, however much text it read.
    left = packed.where("is_open").select(F.col("sequence_id").alias("old_id"), F.col("offset").alias("old_offset"), "length")
    tasks = max(1, -(-left.count() // REPACKED_AT_ONCE))
    moved = (left.repartition(tasks, "old_id").sortWithinPartitions(F.desc("length"), "old_id", "old_offset")
             .mapInArrow(_repack(size), "old_id long, old_offset long, new_id long, new_offset long"))
    columns = ["doc_id", "piece", "start", "length", "ids"]
    again = packed.where("is_open").join(moved, (F.col("sequence_id") == F.col("old_id")) & (F.col("offset") == F.col("old_offset"))).select(
        *columns, F.col("new_id").alias("sequence_id"), F.col("new_offset").alias("offset"))
    return packed.where("not is_open").select(*columns, "sequence_id", "offset").unionByName(again)
