"""Pack documents into token sequences of a fixed length with Karmarkar-Karp differencing.

Every document becomes its token ids and an end id.  Whole sequences are cut
from long documents first; what remains of each document is dealt into
windows of nearly equal load by multiway differencing, which merges the two
partial partitions of largest spread with opposing order until one is left.
The number of windows starts at the least possible and rises whenever a
window exceeds the sequence length.

Documents are tokenised and packed in the task that reads them, a bounded
number of pieces at a time, so nothing is shuffled and a lost task repeats
with the same result.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.texts import slices

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"


@functools.lru_cache(maxsize=2)
def encoder(path: str):
    """The byte-level BPE encoder of a rank file: one base64 token and its id on each line."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal ``sizes`` into ``windows`` groups of nearly equal sums; returns the group of each size."""
    loads = {i: np.concatenate(([size], np.zeros(windows - 1, np.int64))) for i, size in enumerate(sizes.tolist())}
    heap = [(-size, i) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = loads.pop(a) + loads.pop(b)[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        total -= total[-1]
        node = len(sizes) + len(merges)
        merges.append((a, b, order))
        loads[node] = total
        heapq.heappush(heap, (-int(total[0]), node))
    groups = {heap[0][1]: np.arange(windows)} if heap else {}
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        slots = np.empty(windows, np.int64)
        slots[order] = groups.pop(node)
        groups[a], groups[b] = slots, slots[::-1]
    return np.array([groups[i][0] for i in range(len(sizes))], np.int64)


def windows_of(sizes: np.ndarray, length: int) -> np.ndarray:
    """The window of each piece, none above ``length``, with as few windows as differencing allows."""
    windows = max(1, -(-int(sizes.sum()) // length))
    while True:
        groups = differencing(sizes, windows)
        over = int((np.bincount(groups, sizes, windows) > length).sum())
        if not over:
            return groups
        windows += 1 + over // 64


class _Packer:
    """The pieces of one task: full sequences go out at once, the rest waits for a pool to be dealt out."""

    def __init__(self, length: int, cut: int, pool: int, first: int):
        self.length, self.cut, self.pool, self.sequence = length, cut, pool, first
        self.done: list[tuple] = []
        self.waiting: list[tuple] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        whole = len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            self.done.append((doc_id, start, ids[start : start + self.length], len(ids), self.sequence, 0))
            self.sequence += 1
        self.waiting += [(doc_id, start, ids[start : start + self.cut], len(ids)) for start in range(whole, len(ids), self.cut)]
        if len(self.waiting) >= self.pool:
            self.deal()

    def deal(self) -> None:
        """Pack what waits."""
        if not self.waiting:
            return
        groups = windows_of(np.array([len(piece[2]) for piece in self.waiting], np.int64), self.length)
        filled = dict.fromkeys(groups.tolist(), 0)
        number = {group: self.sequence + i for i, group in enumerate(filled)}
        for piece, group in zip(self.waiting, groups.tolist(), strict=True):
            self.done.append((*piece, number[group], filled[group]))
            filled[group] += len(piece[2])
        self.sequence += len(filled)
        self.waiting = []

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        """The packed pieces so far."""
        doc_id, start, ids, tokens, sequence, offset = zip(*self.done, strict=True) if self.done else ((),) * 6
        self.done = []
        columns = (doc_id, start, [len(x) for x in ids], tokens, sequence, offset, [x.tobytes() for x in ids])
        return pa.record_batch([pa.array(x, field.type) for x, field in zip(columns, schema, strict=True)], schema=schema)


def pack_sequences(
    df: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1, cut: int = 512, pool: int = 2048
) -> DataFrame:
    """Pack every row of ``df`` into sequences of at most ``length`` tokens; one row per piece.

    A document is the ids of its text and then ``end_id``.  What remains
    after its whole sequences is cut into pieces of at most ``cut`` tokens,
    and ``pool`` pieces are dealt into windows together.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``token_ids``, the ids as little-endian unsigned 32-bit
    numbers.  A null or empty text is a document of the end id alone; a null
    id is kept; repeated rows are packed once each; an empty table gives no
    rows; other columns are not read.
    """
    kind = df.schema[doc_id].dataType
    schema = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode
        packer = _Packer(length, cut, pool, TaskContext.get().partitionId() << 32)
        out = None
        for part in slices(batches):
            out = out or pa.schema([pa.field("doc_id", part.schema.field("doc_id").type), *fields])
            for key, value in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                packer.add(key, np.array([*encode(value or "", allowed_special="all"), end_id], "<u4"))
            if packer.done:
                yield packer.take(out)
        packer.deal()
        if packer.done:
            yield packer.take(out)

    fields = [pa.field(name, pa.binary() if kind_ == "binary" else pa.int64()) for name, kind_ in (x.split() for x in schema.split(", "))]
    narrow = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(pack, f"doc_id {kind.simpleString()}, {schema}")
