"""Licence notices in documents, found by votes on text diagonals.

Every pair of neighbouring words of a document is joined to the places where licence
templates hold the same pair. Document place minus template place is the diagonal, so
the words of one notice all vote for the same one. Words left out or added move the
rest of a notice to a neighbouring diagonal. So the votes are gathered in narrow strips
of diagonals, and a strip that holds enough of a template is verified: the longest run of
votes that follows the word order of both texts must cover enough of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.sources.tables import read_table

#: What stands between words, in lower-cased text.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence; each place where one stands counts.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Opening words of licence notices, matched with gaps.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution"),
]

#: Words left out or added at one place move the diagonal by at most this much.
NEIGHBOURS = 3

#: Most template places in word order among ``votes`` on the diagonals from ``low`` to ``low + spread``.
#: ``done`` holds the votes seen so far, each with the longest run that ends there.
IN_ORDER = f"""aggregate(
    filter(votes, v -> v.diagonal BETWEEN low AND low + spread),
    cast(array() AS array<struct<at:int,diagonal:int,run:int>>),
    (done, v) -> concat(done, array(named_struct('at', v.at, 'diagonal', v.diagonal, 'run', 1 + coalesce(array_max(transform(
        filter(done, d -> d.at < v.at AND d.at + d.diagonal < v.at + v.diagonal AND abs(d.diagonal - v.diagonal) <= {NEIGHBOURS}),
        d -> d.run)), 0)))),
    done -> array_max(done.run))"""


def folded(text: Column) -> Column:
    """The text with A-Z in lower case. ``lower`` also turns the Kelvin sign and the dotted
    capital I into ASCII letters; they are swapped for other letters first."""
    return F.lower(F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")), F.lit("\u0130"), F.lit("\u00e5")))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(folded(text), BETWEEN), "")


def template_places(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Hash of each word pair of the templates: ``pair, template, label, exact, length, at``."""
    rows = [(label + ":" + text, label, exact, text.split()) for exact, group in ((True, phrases), (False, notices)) for label, text in group]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, words array<string>")
    return (table.select("*", (F.size("words") - 1).alias("length"), F.posexplode("words").alias("at", "word"))
            .where("at < length").select(F.expr("xxhash64(word, words[at + 1])").alias("pair"), "template", "label", "exact", "length", "at"))


def scan_licenses(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  coverage: float = 0.75) -> DataFrame:
    """Licence spans in ``documents`` (doc_id, text), one row each:
    ``doc_id, label, exact, first_word, share``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased and
    counted from 0. ``exact`` rows are places of a phrase word for word. The others are
    notices of which at least ``coverage`` of the word pairs were found, each once and in
    order. Each pair that may be missing can move the rest by ``NEIGHBOURS`` words. Of finds
    that overlap so far, the fullest is given. Texts that are null, empty or of one word
    have no rows. Rows that repeat a doc_id are read as one document holding all their
    spans; rows without a doc_id are left out.
    """
    # The one-element explode makes the words a column of their own; else each use would split the text again.
    words = documents.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    pairs = words.select("doc_id", F.posexplode(F.expr("transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))")).alias("place", "pair"))
    places = (template_places(documents.sparkSession, phrases, notices)
              .withColumn("needed", F.when(F.col("exact"), F.col("length")).otherwise(F.ceil(F.col("length") * F.lit(coverage))).cast("int"))
              .withColumn("spread", F.when(F.col("exact"), 0).otherwise(NEIGHBOURS * F.greatest(F.col("length") - F.col("needed"), F.lit(1)))))
    # Strip k holds all spans whose lowest diagonal is one of the spread + 1 from k * (spread + 1) on.
    strips = (pairs.join(F.broadcast(places), "pair").withColumn("diagonal", F.expr("place - at"))
              .withColumn("strip", F.explode(F.expr("sequence(floor((diagonal - spread) / (spread + 1)), floor(diagonal / (spread + 1)))")))
              .groupBy("doc_id", "template", "label", "exact", "length", "needed", "spread", "strip")
              .agg(F.collect_set(F.struct("at", "diagonal")).alias("votes"))
              .where("size(votes) >= needed AND size(array_distinct(votes.at)) >= needed"))
    best = (strips.withColumn("votes", F.array_sort("votes"))
            .withColumn("lows", F.expr("filter(array_distinct(votes.diagonal), d -> d < (strip + 1) * (spread + 1) AND d >= strip * (spread + 1))"))
            .withColumn("found", F.expr(f"array_max(transform(lows, low -> named_struct('run', {IN_ORDER}, 'low', low)))"))
            .where("found.run >= needed"))
    along = Window.partitionBy("doc_id", "template").orderBy("strip")
    fuller = lambda other: F.coalesce((F.abs(other["low"] - F.col("found.low")) <= F.col("spread")) & (other > F.col("found")), F.lit(False))
    return (best.withColumn("before", F.lag("found").over(along)).withColumn("after", F.lead("found").over(along))
            .where(~fuller(F.col("before")) & ~fuller(F.col("after")))
            .select("doc_id", "label", "exact", F.greatest("found.low", F.lit(0)).alias("first_word"), (F.col("found.run") / F.col("length")).alias("share")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the naming phrases."""
    documents = read_table(spark, folder, "documents")
    exact, joined = F.col("exact"), lambda labels: F.array_join(F.sort_array(labels), ",")
    found = scan_licenses(documents).groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"), joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    counted = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
