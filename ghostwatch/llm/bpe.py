"""Byte-level BPE encoding and decoding of text columns.

Encoding follows the merge table of a tokenizer file. A block of texts is cut
into words, and each word not met before joins one index that maps every pair
of neighbouring symbols to all its positions. The ranks present are then
applied once each, in ascending order: all positions of a pair are merged
together, and only the lists of the pairs beside them are updated.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.session import ship_package

# How this kind of tokenizer cuts text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Where a space does not simply start the next word.
ODD_SPACE = regex.compile(r"^ | $|[\s\x1c-\x1f] | [\s\x1c-\x1f]")
SHIFT = 20
BLOCK_CHARS = 500_000
CACHED_PIECES = 400_000
CACHED_WORDS = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_tables(path: str) -> dict:
    """The merge and decoding tables of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    chars = byte_characters()
    byte_of = {c: b for b, c in enumerate(chars)}
    merges, made_by = [], {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        if max(made_by.get(left, -1), made_by.get(right, -1)) >= rank:
            raise ValueError("a merge uses a token that only a later merge makes")
        made_by.setdefault(left + right, rank)
        merges.append((vocab[left], vocab[right], vocab[left + right]))
    spelled = {i: bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode()
               for t, i in (vocab | special).items()}
    return {"bytes": [vocab[c] for c in chars], "merges": merges, "special": special, "spelled": spelled}


class Encoder:
    """Encodes blocks of texts; remembers words and their pieces, up to a bound."""

    def __init__(self, tables: dict):
        self.merges = tables["merges"]
        self.ranks = {a << SHIFT | b: r for r, (a, b, _) in enumerate(self.merges)}
        self.byte_ids = np.array([*tables["bytes"], -1], np.int32)
        self.byte_ranks = np.full((257, 257), -1, np.int32)
        byte_of = {t: b for b, t in enumerate(tables["bytes"])}
        for r, (a, b, _) in enumerate(self.merges):
            if a in byte_of and b in byte_of:
                self.byte_ranks[byte_of[a], byte_of[b]] = r
        self.special = tables["special"]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # words that follow a space

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        # One line of bytes with a gap (256) before, between and after the words.
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1)
        line = np.full(int(ends[-1]) + 1 if words else 1, 256)
        inside = np.ones(len(line), bool)
        inside[0] = inside[ends] = False
        line[inside] = np.frombuffer(b"".join(words), np.uint8)

        # The index of places by rank, at first from a table of all byte pairs.
        rank_at = self.byte_ranks[line[:-1], line[1:]]
        found = np.flatnonzero(rank_at >= 0)
        found = found[np.argsort(rank_at[found], kind="stable")]
        active, cuts = np.unique(rank_at[found], return_index=True)
        active = active.tolist()
        places = {r: x.tolist() for r, x in zip(active, np.split(found, cuts[1:]))}

        symbols = self.byte_ids[line].tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        merges, rank_of = self.merges, self.ranks.get
        while active:
            rank = heappop(active)
            a, b, made = merges[rank]
            spots = places.pop(rank)
            for i in sorted(spots) if a == b else spots:
                j = after[i]
                if symbols[i] != a or symbols[j] != b:
                    continue  # an earlier merge used one of the two
                k = after[i] = after[j]
                h = before[i]
                before[k] = i
                symbols[i] = made
                symbols[j] = -2
                # A gap is negative and has no rank with anything.
                for left, pair in ((h, symbols[h] << SHIFT | made), (i, made << SHIFT | symbols[k])):
                    rank = rank_of(pair)
                    if rank is not None:
                        if rank in places:
                            places[rank].append(left)
                        else:
                            places[rank] = [left]
                            heappush(active, rank)
        flat = np.array(symbols, dtype=np.int32)
        left = flat >= 0
        stops = (np.cumsum(left)[ends] * 4).tolist()
        data = flat[left].tobytes()
        return [data[s:e] for s, e in zip([0, *stops], stops)]

    def learn(self, known: dict[str, bytes], new: set[str], prefix: str) -> None:
        cut = {text: WORDS.findall(prefix + text) for text in new}
        words = list({w for ws in cut.values() for w in ws}.difference(self.pieces))
        self.pieces.update(zip(words, self.merge([w.encode() for w in words])))
        ids = self.pieces
        for text, ws in cut.items():
            known[text] = ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws])

    def sections(self, text: str) -> Iterator[tuple[bool | None, list[str]]]:
        """The text in parts: a special token, words with odd spaces, or words between single spaces."""
        parts = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                yield None, [part]
            elif ODD_SPACE.search(part):
                yield False, WORDS.findall(part)
            elif part:
                yield True, part.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        cut = [list(self.sections(t)) for t in texts]
        plain, spaced = set(), set()
        for parts in cut:
            for single, words in parts:
                if single:
                    plain.add(words[0])
                    spaced.update(words[1:])
                elif single is False:
                    plain.update(words)
        # Pieces take long to merge; words are soon put together from them again.
        if len(self.pieces) > CACHED_PIECES:
            self.pieces = {}
        if len(self.plain) + len(self.spaced) > CACHED_WORDS:
            self.plain = {w: self.plain[w] for w in plain.intersection(self.plain)}
            self.spaced = {w: self.spaced[w] for w in spaced.intersection(self.spaced)}
        self.learn(self.plain, plain.difference(self.plain), "")
        self.learn(self.spaced, spaced.difference(self.spaced), " ")
        out = []
        for parts in cut:
            ids = []
            for single, words in parts:
                if single:
                    ids.append(self.plain[words[0]])
                    ids.extend(map(self.spaced.__getitem__, words[1:]))
                elif single is False:
                    ids.extend(map(self.plain.__getitem__, words))
                else:
                    ids.append(np.int32(self.special[words[0]]).tobytes())
            out.append(b"".join(ids))
        return out


def blocks(texts: list[str], most: int = 10_000) -> Iterator[list[str]]:
    """Runs of at most ``most`` texts of bounded total length; a longer text is a block of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i - start == most or size and size + len(text) > BLOCK_CHARS:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


@lru_cache(maxsize=1)
def shared_encoder(tables: Broadcast) -> Encoder:
    """One encoder per worker process, so that a task starts with the words of earlier ones."""
    return Encoder(tables.value)


def spellings(spelled: dict[int, bytes]) -> list[bytes]:
    """The bytes of every token by its id; ids that no token has give nothing."""
    return [spelled.get(i, b"") for i in range(max(spelled) + 1)]


def id_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def encode_text(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Token ids (``array<int>``) of a text column under the tokenizer file at ``tokenizer``.

    Special tokens written in a text become their ids; none are added. A null
    or empty text gives an empty array. Texts of any length are encoded whole.
    """
    ship_package(spark)
    tables = read_tables(tokenizer)
    del tables["spelled"]  # needed for decoding only
    sent = spark.sparkContext.broadcast(tables)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(sent)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield id_lists([x for block in blocks(texts) for x in encoder.encode(block)])

    # Nondeterministic only so that two uses of the column do not encode twice.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decode_ids(spark: SparkSession, ids: Column | str, tokenizer: str) -> Column:
    """The text of a token id column, special tokens included.

    Ids outside the vocabulary give nothing, bytes that are not UTF-8 give
    replacement characters, and a null array gives an empty text.
    """
    ship_package(spark)
    sent = spark.sparkContext.broadcast(read_tables(tokenizer)["spelled"])

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = spellings(sent.value)
        for batch in batches:
            texts = []
            for row in batch:
                values = row.values
                tokens = np.empty(0, np.int64) if values is None else values.drop_null().to_numpy(zero_copy_only=False)
                tokens = tokens[(tokens >= 0) & (tokens < len(known))]
                texts.append(b"".join([known[i] for i in tokens.tolist()]).decode("utf-8", "replace"))
            yield pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def recode_text(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Both ways at once: a struct of the token ids (``ids``) and the text decoded from them (``decoded``).

    The same as :func:`encode_text` followed by :func:`decode_ids`, but a task
    needs one Python worker instead of two, and the ids cross to it only once.
    """
    ship_package(spark)
    sent = spark.sparkContext.broadcast(read_tables(tokenizer))

    def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, known = shared_encoder(sent), spellings(sent.value["spelled"])
        for batch in batches:
            ids, decoded = [], []
            for block in blocks([t or "" for t in batch.to_pylist()]):
                coded = encoder.encode(block)
                ids += coded
                decoded += [
                    b"".join(map(known.__getitem__, np.frombuffer(x, np.int32).tolist())).decode("utf-8", "replace")
                    for x in coded
                ]
            yield pa.StructArray.from_arrays([id_lists(ids), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return F.arrow_udf(recode, "ids array<int>, decoded string").asNondeterministic()(text)


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The first digest is that of the decimal ids joined by commas, the second
    that of the text decoded from those ids.
    """
    coded = docs.select(
        F.col(id_col).alias("doc_id"), recode_text(docs.sparkSession, F.col(text_col), tokenizer).alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
