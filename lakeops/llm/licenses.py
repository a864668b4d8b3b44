"""Licence notices by diagonal voting.

Texts and licence templates are cut into rolling word pairs. Spark joins the pairs of
all documents to the template positions with the same hash. Each hit votes for a
diagonal, the difference of its place in the document and in the template: a notice
quoted in full puts all its votes on one diagonal, one with words added or dropped on
a few neighbouring ones, which are merged. A merged span counts if enough of its template
stands there. Templates of under ``LONG_WORDS`` words are too easily met by chance, so they
count only word for word, on one diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeops.llm.words import text_blocks, words

GRAM_WORDS = 2
MIN_COVER = 0.7
MAX_SHIFT = 3
LONG_WORDS = 10

# Phrases that name a licence wherever their words stand together.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# Openings of common licence notices.
NOTICES = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
    ),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    (
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
        "was not distributed with this file you can obtain one at",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "all rights reserved"),
)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, first word) of each rolling word pair, and the word counts' bounds."""
    found = words(texts)
    grams = found.shingles(GRAM_WORDS)
    sizes = np.maximum(np.diff(found.bounds) - GRAM_WORDS + 1, 0)
    whole = np.repeat(sizes > 0, np.diff(grams.bounds))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return grams.hashes[whole].view(np.int64), owner, place


def _gram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's word pairs (place, gram), and one row without gram that has its
    number of words as place."""
    for batch in batches:
        for block in text_blocks(batch, "text"):
            sizes = np.diff(words(block.column("text")).bounds)
            grams, owner, place = _grams(block.column("text"))
            owner = pa.array(np.concatenate([np.arange(len(sizes)), owner]))
            yield pa.record_batch(
                [
                    block.column("row").take(owner),
                    block.column("doc_id").take(owner),
                    pa.array(np.concatenate([sizes, place]).astype(np.int64)),
                    pa.concat_arrays([pa.nulls(len(sizes), pa.int64()), pa.array(grams)]),
                ],
                ["row", "doc_id", "place", "gram"],
            )


def template_positions() -> list[tuple[int, int, int]]:
    """(template, position, gram) of all phrases and notices; phrases come first."""
    grams, owner, place = _grams(pa.array([text for _, text in PHRASES + NOTICES]))
    return list(zip(owner.tolist(), place.tolist(), grams.tolist()))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``; ``phrases``, the (label, word) of every phrase
    in full; ``notices``, the (label, word, cover) of every notice that is covered for
    at least ``MIN_COVER``. Words count from 0.

    Null texts have no words; repeated rows give repeated results. The templates are a
    fixed list of a few hundred positions, so they are broadcast. A document's hits meet
    in one task; their number is bounded by its length.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    grams = rows.mapInArrow(_gram_batches, "row long, doc_id long, place long, gram long")
    positions = spark.createDataFrame(template_positions(), "template int, position long, gram long")
    hits = grams.join(F.broadcast(positions), "gram", "left").where("template is not null or gram is null")
    hits = hits.select("row", "doc_id", "template", "position", "place").repartition("row")

    names = F.array(*[F.lit(label) for label, _ in PHRASES + NOTICES])
    sizes = F.array(*[F.lit(len(text.split()) - GRAM_WORDS + 1) for _, text in PHRASES + NOTICES])
    exact = F.get(F.array(*[F.lit(len(text.split()) < LONG_WORDS) for _, text in PHRASES + NOTICES]), "template")
    diagonal = F.col("place") - F.coalesce("position", F.lit(0))
    votes = hits.groupBy("row", "doc_id", "template", diagonal.alias("diagonal")).agg(F.collect_set("position").alias("covered"))
    lines = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(lines)
    apart = exact | F.coalesce(gap > MAX_SHIFT, F.lit(True))
    telling = (F.size("covered") > 1) | (F.get(sizes, "template") < 3) | F.col("template").isNull()
    spans = (
        votes.where(telling)
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(lines))
        .groupBy("row", "doc_id", "template", "span")
        .agg(F.min("diagonal").alias("word"), F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("votes"))
        .withColumn("cover", F.col("votes") / F.get(sizes, "template"))
        .withColumn("label", F.get(names, "template"))
    )
    enough = F.col("cover") >= F.when(exact, 1.0).otherwise(MIN_COVER)
    phrase = (F.col("template") < len(PHRASES)) & enough
    notice = (F.col("template") >= len(PHRASES)) & enough
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("word"))).alias("n_words"),
        F.sort_array(F.collect_list(F.when(phrase, F.struct("word", "label")))).alias("phrases"),
        F.sort_array(F.collect_list(F.when(notice, F.struct("word", "label", "cover")))).alias("notices"),
    ).drop("row")


def license_summary(docs: DataFrame) -> DataFrame:
    """Counts, first and last place and labels of each document's licence notices."""
    found = scan_licenses(docs)
    stated = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "notices.label"))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.cover"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(stated, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        score.alias("score"),
    )
