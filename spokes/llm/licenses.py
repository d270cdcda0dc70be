"""License scan by diagonal voting.

Every run of k words of every text is hashed and joined with the positions at which the
templates hold the same run. A hit votes for its diagonal: the word position in the text
less that in the template. A copied passage puts all its votes on one diagonal, an
edited copy on a few neighbouring ones, which are merged. The span of the merged diagonals is then
verified against the template: what counts is the longest series of its runs that stands in the span in the
template's own order. That is all of them for a phrase, so each of its words stands in
place, and ``MIN_SHARE`` of them for a notice, whose span can't be longer than ``MAX_STRETCH`` notices.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.wordscan import ALNUM_WORDS, gram_hashes, hash_words, scan, word_hashes

PHRASE_GRAM = 2
NOTICE_GRAM = 4
MIN_SHARE = 0.5
#: Diagonals this close belong to one copy: so many words may be missing or added in a row.
MAX_SHIFT = 8
#: A longer span is not one notice with changes, but parts of it over and over.
MAX_STRETCH = 2
#: A template table up to this many rows is broadcast (16 MB); a larger one is left to Spark.
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    exact: bool = False  # a phrase whose words must all stand in a row


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)

# Opening notices of public licences, as their texts have them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
)


def word_grams(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (id, text_hash, at, gram): hashes of all runs of two and of four words, and where each starts."""
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_grams, f"id {texts.schema['id'].dataType.simpleString()}, text_hash bigint, at int, gram bigint")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan(batch.column("text"), ALNUM_WORDS, lower=True):
            hashes = word_hashes(part)
            for n in (PHRASE_GRAM, NOTICE_GRAM):
                first, grams = gram_hashes(hashes, part.bounds, n)
                text = np.searchsorted(part.bounds, first, "right") - 1
                at = (first - part.bounds[text]).astype(np.int32)
                row = pa.array(part.first + text)
                about = [batch.column(name).take(row) for name in ("id", "text_hash")]
                yield pa.RecordBatch.from_arrays([*about, pa.array(at), pa.array(grams.view(np.int64))], ["id", "text_hash", "at", "gram"])


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Rows (template, exact, label, n_words, n_grams, place, gram) for all runs of words of the templates."""
    rows = []
    for k, template in enumerate(templates):
        words = template.text.split()
        size = PHRASE_GRAM if template.exact else NOTICE_GRAM
        if len(words) < size:
            raise ValueError(f"template {template.text!r} needs {size} words at least")
        grams = hash_words(words, size).view(np.int64).tolist()
        rows += [(k, template.exact, template.label, len(words), len(grams), place, gram) for place, gram in enumerate(grams)]
    table = spark.createDataFrame(rows, "template int, exact boolean, label string, n_words int, n_grams int, place int, gram bigint")
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def in_order(diagonals: pa.Array) -> pa.Array:
    """Per span, given as (diagonal, places): the most runs of the template that stand in it in the template's order."""
    counts = []
    for span in diagonals.to_pylist():
        # By place in the text; of the template's places that one run of the text has, only one may be taken.
        hits = sorted((row["diagonal"] + place, -place) for row in span for place in row["places"])
        ends: list[int] = []  # the lowest last place of a series of each length
        for _, place in hits:
            at = bisect_left(ends, -place)
            ends[at : at + 1] = [-place]
        counts.append(len(ends))
    return pa.array(counts, pa.int32())


def license_matches(documents: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, label, exact, first_word, last_word, share), one for each place where a text holds a template.

    ``first_word`` and ``last_word`` are word positions from 0, ``share`` is the part of the template's
    runs that stand there in order. A-Z count as a-z; words are ASCII letters, digits and all characters beyond
    ASCII. Null and empty texts match nothing. Rows that repeat both id and text count once; different texts
    under one id are searched apart.
    """
    hits = word_grams(documents, id_column, text_column).join(template_grams(documents.sparkSession, templates), "gram")
    text = ["id", "text_hash", "template"]
    about = [*text, "label", "exact", "n_words", "n_grams"]
    diagonals = hits.groupBy(*about, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    # A phrase is never merged: each of its places has a diagonal of its own.
    phrases = diagonals.filter(F.col("exact") & (F.size("places") == F.col("n_grams"))).select(
        "id", "label", "exact", F.col("first").alias("first_word"), (F.col("last") + PHRASE_GRAM - 1).alias("last_word"), F.lit(1.0).alias("share")
    )
    by_diagonal, in_copy = Window.partitionBy(*text).orderBy("diagonal"), Window.partitionBy(*text, "copy")
    spans = (
        diagonals.filter(~F.col("exact"))
        .withColumn("apart", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT, F.lit(True)))
        .withColumn("copy", F.count_if("apart").over(by_diagonal))
        .withColumns({"first_word": F.min("first").over(in_copy), "last_word": F.max("last").over(in_copy) + NOTICE_GRAM - 1})
        # Before the hits of a span are gathered, so that there are never more than a few notices hold.
        .filter(F.col("last_word") - F.col("first_word") < MAX_STRETCH * F.col("n_words"))
        .groupBy(*about, "copy", "first_word", "last_word")
        .agg(F.collect_list(F.struct("diagonal", "places")).alias("hits"), F.sum(F.size("places")).alias("votes"))
        .filter(F.col("votes") >= MIN_SHARE * F.col("n_grams"))
    )
    notices = spans.withColumn("share", F.arrow_udf(in_order, "int")("hits") / F.col("n_grams")).filter(F.col("share") >= MIN_SHARE)
    return phrases.unionByName(notices.select(*phrases.columns))


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int64), *[p.n_words for p in scan(texts, ALNUM_WORDS, lower=True)]]))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the places of licence phrases, and the labels of all licences found."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    matches = license_matches(documents).select("id", F.lit(0).cast("bigint").alias("words"), "label", "exact", "first_word", "share")
    words = documents.select(
        F.col("doc_id").alias("id"), F.arrow_udf(_count_words, "bigint")("text").alias("words"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("boolean").alias("exact"), F.lit(None).cast("int").alias("first_word"), F.lit(None).cast("double").alias("share"),
    )
    place = F.when(F.col("exact"), F.col("first_word")).cast("bigint")
    labels = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return words.union(matches).groupBy(F.col("id").alias("doc_id")).agg(
        F.max("words").alias("n_words"),
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
