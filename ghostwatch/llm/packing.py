"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best-fit: every task keeps a fixed number of open
sequences. A bitset has a bit for each amount of free space that an open
sequence offers, so the tightest fit for a piece is the lowest bit at or above
its length. When a new sequence must be opened and no more are allowed, the
fullest one is closed. Documents are read, tokenised and placed in one pass,
without a shuffle. Of the sequences that a task leaves open, at most one is
half empty or emptier.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghostwatch.llm.bpe import blocks
from ghostwatch.llm.word_numbers import utf8
from ghostwatch.session import ship_package

OPEN_SEQUENCES = 4096
CACHED_WORDS = 900_000
PACKED = "piece int, start long, length long, sequence_id long, offset long, ids binary"


class WordIds(dict):
    """The ids (little-endian, 32 bits) of words between white space under one tokenizer.

    The tokenizer must ignore white space and, in words without special
    tokens, the case of ASCII letters.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in added.values()]
        # A special token stands between the words that are encoded in one call.
        self.gap_id, gap = next((i, t) for i, t in added.items() if t.special)
        self.gap = gap.content

    def learn(self, words: set[bytes]) -> None:
        """Encode words without special tokens. A full stop or comma after a letter is a token of its own."""
        cores, ended = set(), []
        for word in words:
            if word[-1:] in b".," and word[-2:-1].isalnum():
                ended.append(word)
                cores.update((word[:-1], word[-1:]))
            else:
                cores.add(word)
        new = [w for w in cores if w not in self]
        if new:
            text = self.gap.join([w.decode() for w in new])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            gaps = np.flatnonzero(ids == self.gap_id)
            data, starts, stops = ids.tobytes(), [0, *(gaps * 4 + 4).tolist()], [*(gaps * 4).tolist(), 4 * len(ids)]
            self.update(zip(new, [data[a:b] for a, b in zip(starts, stops)]))
        for word in ended:
            self[word] = self[word[:-1]] + self[word[-1:]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of whole texts."""
        if len(self) > CACHED_WORDS:
            self.clear()
        lower = [t.lower() for t in texts]
        odd = [any(s in t for s in self.special) for t in lower]
        words = [[] if o else t.split() for t, o in zip(lower, odd)]
        self.learn(set(filterfalse(self.__contains__, chain.from_iterable(words))))
        ids = [b"".join(map(self.__getitem__, ws)) for ws in words]
        for i in np.flatnonzero(odd).tolist():
            ids[i] = np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, np.uint32).tobytes()
        return ids


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """One table of words for all tasks of a Python worker."""
    return WordIds(spec)


class OpenSequences:
    """Places pieces into the open sequences of one task."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.bits = 0  # bit f is set if an open sequence has f places free
        self.open = 0

    def take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of 1 to ``size`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            if self.open == self.most:
                self.take((self.bits & -self.bits).bit_length() - 1)
            sequence, free = self.next_id, self.size
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.size - free


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 4096,
    end_id: int = 1,
    open_sequences: int = OPEN_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, sequence_id, offset, ids``.

    ``tokenizer`` is a file of the ``tokenizers`` library for :class:`WordIds`.
    Each document ends with ``end_id``, so a null or empty text is one token
    long. Only documents above ``size`` tokens are cut, each piece but the last
    at full length. ``ids`` holds a piece's tokens as little-endian 32-bit
    integers. Repeated rows are packed each time they occur, ids may be null,
    and an empty table gives no rows. Sequence numbers depend on how the rows
    are dealt to tasks: write the result before reading it more than once.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(spec.value)
        opened = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            texts = utf8(batch.column(1))
            coded = [ids + end for block in blocks(texts) for ids in table.encode(block)]
            counts = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            parts = -(-counts // size)
            row = np.repeat(np.arange(len(coded)), parts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * size
            length = np.minimum(counts[row] - start, size)
            # Within a batch the longest come first: short ones then fill the gaps.
            order = np.argsort(-length, kind="stable")
            places = np.empty((len(row), 2), np.int64)
            if len(row):
                places[order] = [opened.place(n) for n in length[order].tolist()]
            ids = [coded[r][4 * s : 4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(places[:, 0]), pa.array(places[:, 1]), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "sequence_id", "offset", "ids"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    packed = rows.mapInArrow(pack, f"id {rows.schema['id'].dataType.simpleString()}, {PACKED}")
    return packed.withColumnRenamed("id", id_col)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids``: the token ids of every packed sequence, in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
