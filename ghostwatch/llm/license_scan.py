"""Find licence phrases and licence notices inside documents.

Every pair of neighbouring words of a document is joined to the places where
the same pair stands in a template. A match at word p of the document and
word t of the template votes for the diagonal p - t: the place where the
template would begin. A phrase stands where one diagonal has a vote from every
pair of the phrase. A longer notice may have words added or left out, which
moves the rest to a neighbouring diagonal, so nearby diagonals are merged
before their share of the template is measured. Pairs are matched by hash and
confirmed by their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of ASCII letters and digits and of any other characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "K"  # the only non-ASCII letter whose lower case is an ASCII one

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# The opening sentences of common licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy "
    "of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
GRAM = 2


def words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case; null counts as empty."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("Ω"))
    return F.array_remove(F.split(F.lower(plain), BETWEEN_WORDS), "")


def grams(text: Column) -> Column:
    """All runs of ``GRAM`` neighbouring words, in order."""

    def of(ws: Column) -> Column:
        return F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - (GRAM - 1), F.lit(0))),
            lambda w, i: F.concat_ws(" ", w, *[F.get(ws, i + j) for j in range(1, GRAM)]),
        )

    # Bound as a lambda variable, so that the words are split once only.
    return F.get(F.transform(F.array(words(text)), of), F.lit(0))


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Where each gram stands in each template; as small as the templates."""
    rows = [
        F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
        for texts, exact in ((phrases, True), (notices, False))
        for text, label in texts.items()
    ]
    return (
        spark.range(1)
        .select(F.explode(F.array(*rows)).alias("t"))
        .select("t.*", grams(F.col("t.template")).alias("all"))
        .select("template", "label", "exact", F.size("all").alias("size"), F.posexplode("all").alias("at", "gram"))
        .withColumn("hash", F.xxhash64("gram"))
    )


def license_places(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    drift: int = 3,
    least_share: float = 0.6,
) -> DataFrame:
    """One row per place: ``doc_id, seal, template, label, exact, first_word, last_word, share``.

    ``exact`` marks phrases, whose words all stand consecutively. A notice
    counts from ``least_share`` of its grams on diagonals at most ``drift``
    apart. ``seal`` is a hash of the text, so rows that share an id but not a
    text stay apart; repeated rows give each place once. Null and empty texts
    and empty tables have no places. Every phrase needs at least two words.
    """
    templates = template_grams(
        docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    )
    hits = (
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("seal"),
            F.posexplode(grams(F.col(text_col))).alias("p", "doc_gram"),
        )
        .withColumn("hash", F.xxhash64("doc_gram"))
        .join(F.broadcast(templates), "hash")
        .filter(F.col("doc_gram") == F.col("gram"))
    )
    diagonals = hits.groupBy(
        "id", "seal", "template", "label", "exact", "size", (F.col("p") - F.col("at")).alias("diagonal")
    ).agg(
        F.collect_set("at").alias("seen"),  # no larger than the template
        F.min("p").alias("first_word"),
        F.max("p").alias("last_gram"),
    )
    order = Window.partitionBy("id", "seal", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(order)
    merged = (
        diagonals.withColumn("opens", (F.col("exact") | gap.isNull() | (gap > drift)).cast("int"))
        .withColumn("place", F.sum("opens").over(order))
        .groupBy("id", "seal", "template", "label", "exact", "size", "place")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("last_gram").alias("last_gram"),
        )
    )
    share = F.col("votes") / F.col("size")
    # A true span is about as long as its template; chance pairs lie far apart.
    tight = F.col("last_gram") - F.col("first_word") < 2 * F.col("size")
    return merged.filter(
        F.when(F.col("exact"), F.col("votes") == F.col("size")).otherwise((share >= least_share) & tight)
    ).select(
        F.col("id").alias("doc_id"), "seal", "template", "label", "exact", "first_word",
        (F.col("last_gram") + (GRAM - 1)).alias("last_word"), share.alias("share"),
    )


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: word count, phrase places and all labels found.

    ``n_base, first_word, last_word, base_labels`` describe phrases only (their
    number, smallest and largest start, counted from 0); ``labels`` adds those
    of notices. ``score`` is the largest share of a template found, 0 if none.
    Rows without a place have null starts and empty labels.
    """
    places = license_places(docs, id_col=id_col, text_col=text_col, **options)
    exact = F.col("exact")

    def joined(value: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(value)), ",")

    found = places.groupBy(F.col("doc_id").alias("found_id"), F.col("seal").alias("found_seal")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("seal"),
        F.size(words(F.col(text_col))).cast("long").alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("seal") == F.col("found_seal"))
    return rows.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
