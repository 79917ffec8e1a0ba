"""Exact deduplication that stays even when one text makes up much of the corpus.

Two texts are equal when they are identical after their ASCII white space is
removed. Copies are combined in three steps, and each compares the whole
normalised text, never its digest alone:

1. every task combines the copies it reads (the partial side of the grouping);
2. groups are merged by digest and text, where the digests that hold more than
   a thousandth of all rows are spread over salts;
3. the winners of those salts are combined into one winner per text.

The text is shuffled once. Only the winners of spread digests, a bounded
number, carry their text into the last step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.session import work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A digest is spread if it holds at least one in this many rows, so at most
# this many digests are ever spread.
SPREAD_SHARE = 1000


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE:
        text = F.replace(text, F.lit(ch), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_digest``.

    Of equal texts the row with the most characters in the original text stays,
    then the one with the smallest id. Null and empty texts are equal to each
    other. Rows that repeat an id are counted each and share their flags; a
    null id loses against any other. Other columns are ignored, whatever their
    names. An empty table gives an empty result. ``digest`` only routes rows:
    two texts with one digest stay apart.
    """
    spark = docs.sparkSession
    work_dir(spark)
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("points"),
        without_white_space(F.col(text_col)).alias("content"),
    ).withColumn("digest", digest(F.col("content")))

    share = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    total = docs.count()
    # As many salts as the digest's share of all partitions: together at most
    # one for each partition and one more for each of the spread digests.
    spread = share.filter(
        (F.col("copies") > 1) & (F.col("copies") * SPREAD_SHARE >= total)
    ).select("digest", F.ceil(F.col("copies") * partitions / F.lit(max(total, 1))).alias("salts"))

    # The order of winners: most characters, then the smallest id (~id falls as id rises).
    rank = F.struct("points", F.bitwise_not(F.col("id")).alias("order"))
    merged = (
        rows.join(F.broadcast(spread), "digest", "left")
        .withColumn("spread", F.col("salts").isNotNull())
        .withColumn("salt", F.when(F.col("spread"), F.pmod(F.xxhash64("id"), F.col("salts"))).otherwise(0))
        .groupBy("digest", "salt", "spread", "content")
        .agg(
            F.max(rank).alias("best"),
            F.count(F.lit(1)).alias("copies"),
            # At most a salt's share of a text's rows, as many as any partition holds.
            F.collect_list(F.struct("id")).alias("ids"),
        )
        .withColumn("seal", F.xxhash64("content"))
        .withColumn("content", F.when(F.col("spread"), F.col("content")))
        .checkpoint()
    )
    same_text = Window.partitionBy("digest", "content")
    winners = merged.filter("spread").select(
        "digest", "salt", "seal", "best",
        F.max("best").over(same_text).alias("top"),
        F.sum("copies").over(same_text).alias("all_copies"),
    )
    return (
        merged.join(F.broadcast(winners), ["digest", "salt", "seal", "best"], "left")
        .withColumn("keep_id", F.bitwise_not(F.coalesce("top", "best")["order"]))
        .select(
            F.explode("ids").alias("member"),
            "keep_id",
            F.coalesce("all_copies", "copies").alias("group_size"),
            F.col("digest").alias("text_digest"),
        )
        .select(
            F.col("member.id").alias("doc_id"),
            "keep_id",
            "group_size",
            F.col("member.id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_digest",
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with one row for each distinct text, all columns unchanged.

    The rule of :func:`exact_copies` picks the row; of rows that repeat both
    the id and the text, one stays.
    """
    kept = exact_copies(docs, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_digest").alias("_kept_digest")
    ).distinct()
    mark = sha256(without_white_space(F.col(text_col)))
    # One struct column keeps the input's columns apart from the helper's.
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), mark.alias("_digest"))
    return (
        packed.join(
            kept,
            (F.col("_digest") == F.col("_kept_digest"))
            & F.col(f"_row.`{id_col}`").eqNullSafe(F.col("_kept_id")),
        )
        .groupBy("_kept_digest", "_kept_id")
        .agg(F.max_by("_row", F.length(F.coalesce(F.col(f"_row.`{text_col}`"), F.lit("")))).alias("_row"))
        .select("_row.*")
    )
