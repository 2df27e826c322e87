"""Token ids in compact binary segments: patched frame-of-reference blocks.

Ids are stored in blocks of 128. Each block subtracts its minimum and packs the
differences at a width that fits most of them; the few that need more bits keep
their low bits in place and their high bits in an exception list. The start of
every block is indexed, so a reader can decode any block alone.

Segments are rows of a parquet table, in order of document id: whole documents,
with their ids and lengths beside the payload. Spark can write that to any store.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import text_or_empty
from strata.llm.shingles import text_slices
from strata.operators.windows import ordered_cumsum
from strata.session import scratch_path
from strata.sources.tables import read_table

BLOCK = 128
FITTING = 0.9  # share of a block's values that its width must hold
SEGMENT_TOKENS = 1 << 19
TEXT_SLICE = 6 << 20
SEGMENTS = ("part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, "
            "block_starts array<long>, payload binary")


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """Word, shift and value number for the values of a block packed at ``width`` bits."""
    for i in range(BLOCK):
        yield i * width // 64, i * width % 64, i


def _exception_places(starts, width, patched, block) -> tuple[np.ndarray, np.ndarray]:
    """Where each exception's place (in bytes) and high bits (in words) stand; ``block`` is its block, ascending."""
    number = np.arange(len(block)) - np.repeat(np.cumsum(patched) - patched, patched)
    first = starts[block] + 8 + 16 * width[block]
    return first + number, (first + (patched[block] + 3) // 4 * 4) // 4 + number


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """(start of each block, payload) of an array of unsigned 32-bit ids.

    A block is: minimum (4 bytes), width and number of exceptions (1 byte each),
    2 bytes unused, 2 x width packed 64-bit words, then per exception its
    place (1 byte each, padded to 4) and its high bits (4 bytes each).
    """
    blocks = -(-len(ids) // BLOCK)
    full = np.empty(blocks * BLOCK, dtype=np.uint64)
    full[:len(ids)] = ids
    full[len(ids):] = ids[-1] if len(ids) else 0
    full = full.reshape(blocks, BLOCK)
    low = full.min(axis=1, initial=np.iinfo(np.uint64).max) if blocks else np.zeros(0, np.uint64)
    offset = full - low[:, None]
    typical = np.partition(offset.astype(np.uint32), int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)] if blocks else low
    width = np.frexp(typical.astype(np.float64))[1]
    high = offset >> width[:, None].astype(np.uint64)
    patched = (high > 0).sum(axis=1)
    sizes = 8 + 16 * width + (patched + 3) // 4 * 4 + 4 * patched
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    out = np.zeros(starts[-1] // 4, dtype=np.uint32)
    at = starts[:-1] // 4
    out[at] = low
    out[at + 1] = width + (patched << 8)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        values = (offset[mine] & np.uint64((1 << int(w)) - 1)).T.copy()
        words = np.zeros((2 * w, len(mine)), dtype=np.uint64)
        for word, shift, i in _lanes(int(w)):
            words[word] |= values[i] << np.uint64(shift)
            if shift + w > 64:
                words[word + 1] |= values[i] >> np.uint64(64 - shift)
        out[at[mine][:, None] + 2 + np.arange(4 * w)] = np.ascontiguousarray(words.T).view(np.uint32)
    block, place = np.nonzero(high)
    by_byte, by_word = _exception_places(starts[:-1], width, patched, block)
    out.view(np.uint8)[by_byte] = place
    out[by_word] = high[block, place]
    return starts[:-1], out.tobytes()


def unpack_blocks(starts: np.ndarray, payload: bytes, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that begin at ``starts``."""
    out, raw = np.frombuffer(payload, dtype=np.uint32), np.frombuffer(payload, dtype=np.uint8)
    at = np.asarray(starts, dtype=np.int64) // 4
    low, head = out[at].astype(np.uint64), out[at + 1]
    width, patched = (head & 255).astype(np.int64), (head >> 8).astype(np.int64)
    full = np.zeros((len(at), BLOCK), dtype=np.uint64)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        words = np.ascontiguousarray(out[at[mine][:, None] + 2 + np.arange(4 * w)]).view(np.uint64).T.copy()
        values, mask = np.empty((BLOCK, len(mine)), dtype=np.uint64), np.uint64((1 << int(w)) - 1)
        for word, shift, i in _lanes(int(w)):
            v = words[word] >> np.uint64(shift)
            if shift + w > 64:
                v = v | words[word + 1] << np.uint64(64 - shift)
            values[i] = v & mask
        full[mine] = values.T
    block = np.repeat(np.arange(len(at)), patched)
    by_byte, by_word = _exception_places(at * 4, width, patched, block)
    full[block, raw[by_byte]] |= out[by_word].astype(np.uint64) << width[block].astype(np.uint64)
    return (full + low[:, None]).reshape(-1)[:count].astype(np.uint32)


class CachedEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The tokenizer never joins a space and the visible character after it with
    what stands before, so a text can be cut in front of such spaces and the ids
    of its pieces joined. Texts with other white space after a space are encoded
    whole. When the memory passes ``most`` words, those that only one slice of
    texts has used are forgotten.
    """
    AMBIGUOUS = r" [\s\p{Z}\x0b\x1c-\x1f\x{85}]"

    def __init__(self, tokenizer, most: int = 700_000):
        self.tokenizer, self.most = tokenizer, most
        self.known: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.starts, self.lengths, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def _forget(self) -> None:
        kept = np.flatnonzero(self.uses > 1) if (self.uses > 1).sum() < self.most // 2 else np.zeros(0, np.int64)
        number = np.full(len(self.uses), -1)
        number[kept] = np.arange(len(kept))
        self.known = {w: n for w, i in self.known.items() if (n := int(number[i])) >= 0}
        sizes = self.lengths[kept]
        ends = np.cumsum(sizes)
        self.pool = self.pool[np.repeat(self.starts[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.starts, self.lengths, self.uses = ends - sizes, sizes, np.zeros(len(kept), np.int64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number in the memory, after learning those not yet known."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            flat, sizes = array("I"), np.zeros(len(new), np.int64)
            for i, e in enumerate(self.tokenizer.encode_batch(new, add_special_tokens=False)):
                ids = e.ids
                sizes[i] = len(ids)
                flat.extend(ids)
            self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.lengths = np.concatenate([self.lengths, sizes])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
            self.pool = np.concatenate([self.pool, np.array(flat, np.uint32)])
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.uses[numbers] += 1
        return numbers

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if len(self.known) > self.most:
            self._forget()
        odd = pc.match_substring_regex(texts, self.AMBIGUOUS).to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        ends = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        number = self._numbers([" " + w for w in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        first = coded.dictionary.take(coded.indices.take(pa.array(ends[:-1]))).to_pylist()
        for i in np.flatnonzero(odd):
            first[i] = texts[int(i)].as_py()
        number[ends[:-1]] = self._numbers(first)
        sizes = self.lengths[number]
        before = np.concatenate([[0], np.cumsum(sizes)])
        shift = (self.starts[number] - before[:-1]).astype(np.int32)
        ids = self.pool[np.repeat(shift, sizes) + np.arange(before[-1], dtype=np.int32)]
        return ids, before[ends[1:]] - before[ends[:-1]]


#: A Python worker keeps its encoder, and so the words it knows, from task to task.
_ENCODERS: dict[str, CachedEncoder] = {}


def _encoder(tokenizer_json: str) -> CachedEncoder:
    if tokenizer_json not in _ENCODERS:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS.clear()
        _ENCODERS[tokenizer_json] = CachedEncoder(Tokenizer.from_str(tokenizer_json))
    return _ENCODERS[tokenizer_json]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write segments in order of doc_id to ``path``.

    A null text has no ids but its end. Rows without doc_id come first, repeated
    rows are written once each; other columns are not carried. Returns the
    table of segments as read back.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, part, segment = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        names, sizes, runs = [], [], []

        def written() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            starts, payload = pack_blocks(ids)
            row = [part, segment, len(ids), names, sizes, starts, payload]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, SEGMENT_TYPES)], SEGMENT_NAMES)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.string())
            for a, some in text_slices(texts, TEXT_SLICE):
                ids, lengths = encoder.encode(some)
                # The end id goes behind each document's own.
                runs.append(np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32))
                names += doc_ids[a:a + len(some)]
                sizes += (lengths + 1).tolist()
                if sum(map(len, runs)) >= SEGMENT_TOKENS:
                    yield written()
                    names, sizes, runs, segment = [], [], [], segment + 1
        if names:
            yield written()

    ranged = docs.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(encode, SEGMENTS).write.parquet(path)
    return docs.sparkSession.read.schema(SEGMENTS).parquet(path)


SEGMENT_NAMES = [c.split()[0] for c in SEGMENTS.split(", ")]
SEGMENT_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def read_token_index(segments: DataFrame) -> DataFrame:
    """Decode all segments: (doc_id, start, n_tokens, ids_crc32) for every document.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, n, names, sizes, starts, payload in zip(*(c for c in batch.columns)):
                ids = unpack_blocks(starts.values.to_numpy(), payload.as_buffer(), n.as_py()).astype("<u4")
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - s:e].tobytes()) for s, e in zip(sizes, ends)]
                rows = len(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(rows, part.as_py()), pa.int32()), pa.array(np.full(rows, segment.as_py()), pa.int32()),
                    names.values, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    sizes = segments.select("part", "segment", F.col("n_tokens").alias("ids"))
    offsets = (ordered_cumsum(sizes, [], ["part", "segment"], "ids", "end")
               .select("part", "segment", (F.col("end") - F.col("ids")).alias("before")))
    docs = segments.mapInArrow(decode, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, closed by id 2, and return their index as read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return read_token_index(write_token_files(docs, tokenizer, 2, scratch_path(spark, "token-files")))
