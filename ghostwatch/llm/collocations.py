"""Mine phrases whose words belong together, by SON partitioning.

The corpus is divided into shards, groups of input partitions. A phrase that
occurs ``support`` times in all must reach a proportional share of that in at
least one shard, so each shard is mined completely at this lower support, the
locally frequent phrases of all shards are united, and these candidates are
counted exactly over the whole corpus.

Mining a shard takes two passes, both over hashes. The first counts words and
pairs of neighbours, the second longer phrases, but only where every pair
inside them was frequent in some shard and can be frequent in all: no other
place can hold a frequent phrase. The candidates are then counted letter by
letter. Hashes therefore only save work and never change a
count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.llm.bpe import blocks
from ghostwatch.llm.byte_words import mixed
from ghostwatch.llm.hash_filter import hash_filter, maybe_in
from ghostwatch.llm.word_numbers import WordNumbers, utf8
from ghostwatch.session import ship_package, work_dir

SHARDS = 20
HELD_WORDS = 1_000_000  # words that a task gathers before it counts them
BREAK = b"."
# Full stops stand for all characters that end a piece, spaces for those that end a word.
MARKS = bytes(ord(".") if b in b".,;:!?\n\x0b\x0c\r" else ord(" ") if b == 9 else b for b in range(256))


class Words:
    """The words of some texts of one language, as numbers; 0 stands between pieces."""

    def __init__(self):
        self.numbers = WordNumbers({BREAK: 0})
        self.runs: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: list[bytes]) -> None:
        data = b".".join(texts).lower().translate(MARKS).replace(b".", b" . ")
        self.runs.append(self.numbers.of([*data.split(), BREAK]))
        self.size += len(self.runs[-1])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of ``lang, body`` rows by language, in portions that fit in memory."""
    held: dict[str, Words] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        texts = np.array([*utf8(batch.column(1)), None], object)[:-1]
        for lang in set(langs.tolist()):
            for block in blocks(texts[langs == lang].tolist()):
                words = held.setdefault(lang, Words())
                words.add(block)
                if words.size > HELD_WORDS:
                    yield lang, held.pop(lang)
        while sum(w.size for w in held.values()) > 2 * HELD_WORDS or len(held) > 1000:
            lang = max(held, key=lambda x: held[x].size)
            yield lang, held.pop(lang)
    yield from held.items()


def hashes(lang: str, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers in order, the hash of each word and of each pair, and where a pair lies in one piece."""
    at = np.concatenate(words.runs)
    seed = xxhash.xxh64_intdigest(lang.encode()) % 2**32
    single = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.numbers), np.uint64, len(words.numbers))[at]
    pairs = mixed(single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:])
    return at, single, pairs, (at[:-1] > 0) & (at[1:] > 0)


def summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams with the sum and the maximum of their numbers."""
    order = np.argsort(grams)
    grams, n = grams[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
    if not len(first):
        return grams, n, n
    return grams[first], np.add.reduceat(n, first), np.maximum.reduceat(n, first)


def longer(hashed: np.ndarray, single: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words at ``starts`` from those that are a word shorter."""
    return mixed(hashed * np.uint64(0x9E3779B97F4A7C15) + single[starts + size - 1])


def frequent_hashes(rows: DataFrame, shards: int, local: int, support: int, longest: int = 2, pairs: np.ndarray | None = None) -> DataFrame:
    """``gram``: hashes of phrases that occur ``local`` times in some shard and ``support`` times in all.

    Without a filter of likely ``pairs`` these are words and pairs, with it
    phrases of 3 to ``longest`` words that consist of such pairs.

    Counts travel as sorted arrays, each holding one range of hashes, and a
    task adds up those of one range.
    """
    ranges = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    edges = np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64)
    sent = rows.sparkSession.sparkContext.broadcast(pairs)

    def mined(lang: str, words: Words) -> list[np.ndarray]:
        at, single, pair, whole = hashes(lang, words)
        if sent.value is None:
            return [single[at > 0], pair[whole]]
        follows = np.append(whole & maybe_in(sent.value, pair), False)
        starts, found = np.flatnonzero(follows), [np.zeros(0, np.uint64)]
        hashed = pair[starts]
        for size in range(3, longest + 1):
            more = follows[starts + size - 2]
            starts = starts[more]
            hashed = longer(hashed[more], single, starts, size)
            found.append(hashed)
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for lang, words in gathered(batches):
            grams, n = np.unique(np.concatenate(mined(lang, words)), return_counts=True)
            cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
            n = n.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(ranges), pa.int32()), pa.array([shard] * ranges, pa.int32()),
                 pa.array([grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([n[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["range", "shard", "grams", "counts"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for shard, grams, n in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(shard, []).append((grams, n))
        shard_counts = [summed(np.frombuffer(b"".join(g for g, _ in parts), np.uint64), np.frombuffer(b"".join(n for _, n in parts), np.uint32))[:2]
                        for parts in held.values()]
        if shard_counts:
            grams, total, most = summed(*map(np.concatenate, zip(*shard_counts)))
            yield pa.RecordBatch.from_arrays([pa.array(grams[(most >= local) & (total >= support)].view(np.int64))], names=["gram"])

    counted = rows.mapInArrow(count, "range int, shard int, grams binary, counts binary")
    return counted.repartitionById(ranges, F.col("range")).select("shard", "grams", "counts").mapInArrow(add, "gram long")


def count_phrases(rows: DataFrame, support: int, longest: int, likely: np.ndarray) -> DataFrame:
    """``lang, phrase, size, n``: phrases that occur ``support`` times, counted by their letters.

    Only places where a phrase and all its beginnings are likely are counted.
    Size 0 counts all words. Phrases travel many to a row, one phrase a line,
    and a task adds up those of one range of hashes.
    """
    sent = rows.sparkSession.sparkContext.broadcast(likely)
    ranges = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def found(lang: str, words: Words) -> Iterator[tuple[int, np.ndarray, list[bytes], np.ndarray]]:
        """Size, hashes, spelling and counts of the phrases of each size."""
        at, single, pairs, whole = hashes(lang, words)
        spelled = list(words.numbers)
        yield 0, np.zeros(1, np.uint64), [b""], np.array([(at > 0).sum()])
        starts = np.flatnonzero((at > 0) & maybe_in(sent.value, single))
        follows = np.append(whole & maybe_in(sent.value, pairs), False)
        code, hashed = at[starts], single[starts]
        for size in range(1, longest + 1):
            if size > 1:
                # Longer phrases start where shorter ones do and go on through one more pair.
                more = follows[starts + size - 2]
                starts, code, hashed = starts[more], code[more], hashed[more]
                hashed = longer(hashed, single, starts, size)
                if size > 2:
                    more = maybe_in(sent.value, hashed)
                    starts, code, hashed = starts[more], code[more], hashed[more]
                code = code * len(spelled) + at[starts + size - 1]
            _, first, code, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
            yield size, hashed[first], [b" ".join([spelled[w] for w in at[i : i + size].tolist()]) for i in starts[first].tolist()], n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in gathered(batches):
            for size, hashed, phrases, n in found(lang, words):
                part = (hashed % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                parts, cuts = np.unique(part[order], return_index=True)
                groups = np.split(order, cuts[1:]) if len(parts) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.astype(np.int32)), pa.array([lang] * len(parts), pa.string()), pa.array([size] * len(parts), pa.int32()),
                     pa.array([b"\n".join([phrases[i] for i in g.tolist()]) for g in groups], pa.binary()),
                     pa.array([n[g].astype(np.uint32).tobytes() for g in groups], pa.binary())],
                    names=["range", "lang", "size", "phrases", "counts"],
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, size, phrases, n in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals[lang, size]
                for phrase, times in zip(phrases.split(b"\n"), np.frombuffer(n, np.uint32).tolist()):
                    total[phrase] += times
        for (lang, size), total in totals.items():
            kept = [(phrase, n) for phrase, n in total.items() if n >= support or not size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(kept), pa.string()), pa.array([p for p, _ in kept], pa.binary()).cast(pa.string()),
                 pa.array([size] * len(kept), pa.int32()), pa.array([n for _, n in kept], pa.int64())],
                names=["lang", "phrase", "size", "n"],
            )

    counted = rows.mapInArrow(count, "range int, lang string, size int, phrases binary, counts binary")
    return counted.repartitionById(ranges, F.col("range")).select("lang", "size", "phrases", "counts").mapInArrow(
        add, "lang string, phrase string, size int, n long")


def frequent_phrases(
    docs: DataFrame, support: int = 100, longest: int = 5, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, phrase, size, n``: words and phrases with at least ``support`` occurrences, and their exact count.

    A row with size 0 and an empty phrase gives the number of all words of
    each language. A null language is ``und``.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("body"))
    # Of all shards' shares of a frequent phrase, one is at least this large.
    local = -(-support // shards)
    short = frequent_hashes(rows, shards, local, support).checkpoint()
    likely = hash_filter(short)
    if longest > 2:
        likely = hash_filter(short.union(frequent_hashes(rows, shards, local, support, longest, likely)))
    return count_phrases(rows, support, longest, likely)


def _parts(size: F.Column, words: F.Column) -> F.Column:
    """Both parts of a phrase for every place where it can be cut."""
    return F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"), F.array_join(F.slice(words, k + 1, size), " ").alias("right")))


def collocations(
    docs: DataFrame,
    support: int = 100,
    longest: int = 5,
    top: int = 2000,
    absorbed_percent: int = 100,
    shards: int = SHARDS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are folded to lower case (A-Z) and divided at line ends and at
    ``. , ; : ! ?``; phrases of 2 to ``longest`` words do not cross these. ``a``
    counts a phrase, ``n`` all words of the language, ``l`` and ``r`` the two
    parts at the weakest cut, and ``score`` is ``1000 * a * n / (l * r)``,
    rounded down. A phrase is left out if ``absorbed_percent`` of its
    occurrences lie in one longer phrase. Null texts count as empty, repeated
    rows count each time, and an empty table gives no rows.
    """
    counts = frequent_phrases(docs, support, longest, shards, text_col, lang_col).checkpoint()
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("words_of"))
    # A phrase inside any longer one also lies inside one that is a single word longer and at least as frequent.
    absorbed = (
        phrases.filter("size > 2").select("lang", "a", F.explode(F.array(
            F.array_join(F.slice("words_of", F.lit(1), F.col("size") - 1), " "),
            F.array_join(F.slice("words_of", F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    whole = phrases.join(absorbed, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    parts = counts.filter(F.col("size").between(1, longest - 1))
    cut = (
        whole.select("lang", "phrase", "a", F.explode(_parts(F.col("size"), F.col("words_of"))).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
        .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    exact = "decimal(19,0)"
    score = F.expr(f"(cast(1000 * a as {exact}) * cast(words as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
    scored = cut.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r", F.col("words").alias("n")).alias("cut")).groupBy(
        "lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.*")
    # The best of many small groups first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(1024))
    best = scored.withColumn("group", group).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).filter(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
