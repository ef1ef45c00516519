"""Corpora as token ids in Arrow files of equal-length sequences.

Each file is an Arrow stream with its index (the Arrow file format), uncompressed,
so a trainer can map it into memory and take any batch without copying.  A row
has ``ids``, a fixed-size list, and ``mask``, a list of the same length that is
false only where the last row of a file is filled up.  Documents follow each
other without gaps, each ended by a chosen id, and cross from row to row.  A
second file beside it says where each document starts.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketlens.llm.files import created, one_a_task, opened, own_name
from ticketlens.llm.tables import written
from ticketlens.llm.words import row_ranges
from ticketlens.session import new_run_dir

#: Sequences in a record batch.
BATCH = 64
#: Bytes of text encoded at a time.
BLOCK = 16 << 20
#: Bytes of pieces and their ids that a worker remembers before it starts afresh.
REMEMBERED = 32 << 20


def _table(values: dict[int, int]) -> bytes:
    return bytes(values.get(k, 0) for k in range(256))


#: What a byte surely is; nothing is said of those above 127 and of control characters.
_WHITE, _LETTER, _DIGIT, _SIGN, _QUOTE = range(1, 6)
_KINDS = _table(
    dict.fromkeys(range(33, 127), _SIGN) | dict.fromkeys(b"\t\n\v\f\r ", _WHITE) | dict.fromkeys(string.ascii_letters.encode(), _LETTER)
    | dict.fromkeys(string.digits.encode(), _DIGIT) | {ord("'"): _QUOTE}
)
#: Bytes that surely begin a character other than white space: some of that begins with C2, E1, E2 or E3.
_SOLID = _table(dict.fromkeys({*range(33, 127), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}, 1))
#: Pairs of kinds, as ``8 * first + second``, that lie in two pieces.  A quote may begin a piece with letters, as in "it's".
_PARTED = _table({
    8 * first + second: 1
    for first, following in {
        _LETTER: (_WHITE, _DIGIT, _SIGN, _QUOTE), _DIGIT: (_WHITE, _LETTER, _SIGN, _QUOTE), _SIGN: (_WHITE, _LETTER, _DIGIT), _QUOTE: (_WHITE, _DIGIT),
    }.items()
    for second in following
})

_encoders: dict[str, Encoder] = {}


def _looked_up(values: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(values.tobytes().translate(table), dtype=np.uint8)


def _pieces(texts: pa.StringArray, uncut: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """Pieces that a byte-level tokenizer encodes by themselves, and the place of each text's first one.

    Such a tokenizer parts letters, digits, signs and white space, and leaves one space with
    what follows it.  Texts are cut on bytes, only where that is certain, so a piece may hold
    several of its parts.  The rows ``uncut`` are one piece each.  The places end with the
    number of pieces.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = offsets - offsets[0]
    if not bounds[-1]:
        return pa.array([], pa.string()), np.zeros(len(bounds), dtype=np.int64)
    data = texts.buffers()[2].slice(int(offsets[0]), int(bounds[-1]))
    text = np.frombuffer(data, dtype=np.uint8)
    kinds = _looked_up(text, _KINDS)
    cut = np.zeros(len(text) + 1, dtype=bool)
    cut[1:-1] = _looked_up(8 * kinds[:-1] + kinds[1:], _PARTED)
    cut[bounds] = True
    solid = _looked_up(text, _SOLID).astype(bool)
    solid[bounds[:-1][np.diff(bounds) > 0]] = False  # the start of a text does not follow what stands before it
    space = text[:-1] == ord(" ")
    cut[1:-1] |= cut[:-2] & (kinds[:-1] == _WHITE) & ~space & solid[1:]  # after a single line end or the like
    cut[:-2] |= space & solid[1:]
    for row in uncut:
        cut[bounds[row] + 1 : bounds[row + 1]] = False
    starts = np.flatnonzero(cut)
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), data), np.searchsorted(starts, bounds)


class Encoder:
    """Encodes texts with a tokenizer of the tokenizers library.

    A byte-level one with the usual pattern cuts a text into pieces and encodes them by
    themselves, so each distinct piece is encoded once and its ids are remembered.  Texts that
    hold an added token, and all texts for any other tokenizer, are encoded whole.
    """

    PLAIN = re.compile(r" ?\S+")
    JOINED = 256

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers  # the library's other parts work without it

        self.tokenizer = own = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if own.get_vocab_size() <= 1 << 16 else "<u4")
        cutter = own.pre_tokenizer
        self.by_piece = isinstance(cutter, pre_tokenizers.ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
        self.by_piece = self.by_piece and not (own.normalizer or own.truncation or own.padding or getattr(own.model, "dropout", None))
        self.added = "|".join(re.escape(token.content) for token in own.get_added_tokens_decoder().values())
        self.line_end = self._whole(["\n"])[0] if self.by_piece else None
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.from_numpy_dtype(self.kind)))

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=self.kind) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lines(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces and their counts, encoded as lines of one text and parted at the line ends."""
        ids = self._whole(["\n".join([*pieces, ""])])[0]
        ends = np.flatnonzero(ids == self.line_end[0]) if len(self.line_end) == 1 else ()
        if len(ends) != len(pieces):
            found = self._whole(pieces)
            return np.concatenate(found), np.array([len(x) for x in found])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, new: pa.StringArray) -> np.ndarray:
        """Remembers new pieces and returns the order in which they are kept."""
        texts = new.to_pylist()
        inner_space = np.array([self.PLAIN.fullmatch(x) is None for x in texts])
        order = np.argsort(inner_space, kind="stable")
        texts, plain = [texts[k] for k in order], len(texts) - int(inner_space.sum())
        found = [self._lines(texts[k : min(plain, k + self.JOINED)]) for k in range(0, plain, self.JOINED)]
        found += [(ids, np.array([len(ids)])) for ids in self._whole(texts[plain:])]
        offsets = np.cumsum(np.concatenate([[0], *(counts for _, counts in found)]))
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([ids for ids, _ in found])))
        self.known, self.ids = pa.concat_arrays([self.known, new.take(pa.array(order))]), pa.concat_arrays([self.ids, ids])
        return order

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.by_piece:
            found = self._whole(texts.to_pylist())
            return np.concatenate(found), np.array([len(x) for x in found])
        if self.known.nbytes + self.ids.nbytes > REMEMBERED:
            self._forget()
        uncut = np.flatnonzero(pc.match_substring_regex(texts, self.added)) if self.added else ()
        pieces, firsts = _pieces(texts, uncut)
        coded = pieces.dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            kept = len(self.known)
            places[new[self._learn(coded.dictionary.take(pa.array(new)))]] = np.arange(kept, kept + len(new))
        found = self.ids.take(pa.array(places).take(coded.indices))
        return found.values.to_numpy(), np.diff(found.offsets.to_numpy()[firsts])


def _encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def _schema(kind: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceFile:
    """Collects ids and writes them in batches of whole sequences."""

    def __init__(self, path: str, kind: np.dtype, length: int):
        self.kind, self.length, self.held, self.size = kind, length, [], 0
        self.schema = _schema(kind, length)
        self.stream = created(path)
        self.writer = pa.ipc.new_file(self.stream, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= BATCH * self.length * self.kind.itemsize:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.held), dtype=self.kind)
        step, at = BATCH * self.length, 0
        while len(ids) - at >= step or (last and at < len(ids)):
            own = ids[at : at + step]
            rows = -(-len(own) // self.length)
            filled = np.zeros(rows * self.length, dtype=self.kind)
            filled[: len(own)] = own
            mask = np.arange(rows * self.length) < len(own)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (filled, mask)]
            self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
            at += len(own)
        self.held = [ids[at:].tobytes()]
        self.size = len(self.held[0])

    def close(self) -> None:
        self._flush(True)
        self.writer.close()
        self.stream.close()


class _Output:
    """A token file and the index of its documents, written together."""

    KINDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def __init__(self, folder: str, encoder: Encoder, end_id: int, length: int, source: str, row: int):
        self.path, self.encoder, self.source, self.row, self.total = own_name(folder, ".arrow"), encoder, source, row, 0
        self.end_id = end_id
        self.sequences = _SequenceFile(self.path, encoder.kind, length)
        self.stream = created(self.path + ".docs")
        self.index = pa.ipc.new_file(self.stream, self.KINDS)

    def add(self, rows: pa.RecordBatch) -> None:
        for first, last in row_ranges(rows.column("text"), BLOCK):
            own = rows.slice(first, last - first)
            ids, counts = self.encoder.encode(own.column("text").cast(pa.string()).fill_null(""))
            self.sequences.add(np.insert(ids, np.cumsum(counts), self.end_id).tobytes())
            ends = self.total + np.cumsum(counts + 1)
            columns = [own.column("doc_id"), pa.array(ends - counts - 1, pa.int64()), pa.array(counts + 1, pa.int64())]
            self.total = int(ends[-1])
            self.index.write_batch(pa.record_batch(columns, schema=self.KINDS))

    def close(self) -> pa.RecordBatch:
        """Ends both files and returns the row that lists them."""
        self.sequences.close()
        self.index.close()
        self.stream.close()
        return pa.RecordBatch.from_pylist([{"source": self.source, "row": self.row, "file": self.path, "n_tokens": self.total}])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """The batch cut where a row does not follow the one before it: source, first row and rows."""
    rows, sources = batch.column("row").to_numpy(), batch.column("source")
    breaks = (np.diff(rows) != 1) | pc.not_equal(sources[1:], sources[:-1]).to_numpy(zero_copy_only=False)
    bounds = [0, *(np.flatnonzero(breaks) + 1).tolist(), len(batch)]
    for first, last in zip(bounds, bounds[1:]):
        if last > first:
            yield sources[first].as_py(), int(rows[first]), batch.slice(first, last - first)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, length: int = 2048, as_stored: bool = False) -> DataFrame:
    """Encodes every text and writes the files; returns one row a file.

    Documents are written in ascending ``doc_id`` order, nulls first, or ``as_stored``: in the
    order of the names and rows of the files that ``docs`` reads, which moves no text between
    tasks.  ``tokenizer_file`` is a definition of the tokenizers library, read by the caller's
    process.  A null text counts as empty and has the end id only; repeated rows are written
    repeatedly.  An empty table gives no file.

    The result has ``source`` and ``row`` (files in this order hold the documents in order),
    ``file`` (of the sequences; ``file`` + ``.docs`` is the index of documents)
    and ``n_tokens``.  Only files listed there count: a repeated task writes new ones.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, following = None, None
        for batch in batches:
            for source, row, rows in _runs(batch):
                if out is None or (source, row) != following:
                    if out is not None:
                        yield out.close()
                    out = _Output(folder, _encoder(definition.value), end_id, length, source, row)
                out.add(rows)
                following = source, row + len(rows)
        if out is not None:
            yield out.close()

    rows = docs.select(F.col("doc_id").cast("long"), "text", *((F.col("_metadata.file_name").alias("source"), F.col("_metadata.row_index").alias("row")) if as_stored else ()))
    if not as_stored:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        rows = rows.select("doc_id", "text", F.lit("").alias("source"), F.monotonically_increasing_id().alias("row"))
    return written(rows.mapInArrow(write, "source string, row long, file string, n_tokens long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """What the listed files hold: one row a document, in the order of ``start``.

    ``doc_id``, ``start`` (ids of all documents before it, over all files),
    ``n_tokens`` with the end id, and ``ids_crc32``, the unsigned CRC-32 of the
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with opened(row["file"]) as data, opened(row["file"] + ".docs") as index:
                    yield from _documents(pa.ipc.open_file(data), pa.ipc.open_file(index), row["offset"])

    before = F.sum("n_tokens").over(Window.orderBy("source", "row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    listed = written(files.select("file", before.alias("offset")), "token-offsets")
    return one_a_task(listed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(data: pa.RecordBatchFileReader, index: pa.RecordBatchFileReader, offset: int) -> Iterator[pa.RecordBatch]:
    ids, at, following = np.empty(0, dtype="<u4"), 0, 0  # the batch in hand, and the position of its first id
    for k in range(index.num_record_batches):
        own, sums = index.get_batch(k), []
        for start, count in zip(own.column("start").to_pylist(), own.column("n_tokens").to_pylist()):
            crc, end = 0, start + count
            while start < end:
                if start >= at + len(ids):
                    at += len(ids)
                    ids = data.get_batch(following).column("ids").values.to_numpy().astype("<u4")
                    following += 1
                crc = zlib.crc32(ids[start - at : end - at], crc)
                start = min(end, at + len(ids))
            sums.append(crc)
        starts = pc.add(own.column("start"), offset)
        yield pa.record_batch([own.column("doc_id"), starts, own.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def encoded(docs: DataFrame, tokenizer_file: str, **options) -> DataFrame:
    """Writes the corpus under the shared folder and returns its documents as read back from the files."""
    return read_tokens(write_tokens(docs, new_run_dir(docs.sparkSession, "tokens"), tokenizer_file, **options))
