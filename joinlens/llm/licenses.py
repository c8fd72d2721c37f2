"""Find license notices in documents by diagonal voting.

Every word pair of every document is joined with the places of the same pair in
license templates.  A match votes for a diagonal: the place in the document less
the place in the template.  Copies of a template gather their votes on one
diagonal, or on neighbouring ones where words were added or left out; these are
merged, and a span counts if enough different pairs of the template are found in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinlens.llm.words import shingle_key, shingle_places, spelled, words


@dataclass(frozen=True)
class Template:
    """A text to look for.  A phrase must stand word for word; a notice may differ in some words."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)
# Opening sentences of the notices that the licenses ask to place in files.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc", "This work is licensed under a Creative Commons Attribution"),
    Template("proprietary", "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form"),
)


def template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``(template, label, phrase, n_pairs, offset, pair, key)`` for each word pair of each template."""
    rows = spark.createDataFrame(
        [(i, t.label, t.phrase, t.text) for i, t in enumerate(templates)], "template int, label string, phrase boolean, text string"
    ).withColumn("words", words("text"))
    placed = rows.select("*", (F.size("words") - 1).alias("n_pairs"), F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("offset"))
    pair = spelled(F.slice("words", F.col("offset") + 1, 2))
    return placed.select(
        "template", "label", "phrase", "n_pairs", "offset", pair.alias("pair"), shingle_key("words", F.col("offset"), 2).alias("key")
    )


def license_spans(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, min_share: float = 0.7, max_shift: int = 3
) -> DataFrame:
    """One row per ``doc_id`` of ``docs`` with the license texts in its whole ``text``.

    Returns ``doc_id, n_words`` and ``spans``, an array of ``(label, phrase, start, share)`` where
    ``start`` is the first word and ``share`` the part of the template's word pairs found, each counted once.  Phrases
    need all pairs on one diagonal, notices ``min_share`` of them over diagonals at most
    ``max_shift`` words apart.  Null and empty texts have no words and no spans.  Templates need
    two words at least; they are a parameter of a few hundred words, so they are broadcast.
    """
    pairs = template_pairs(docs.sparkSession, templates)
    joined = shingle_places(docs, 2).join(F.broadcast(pairs), "key", "left")
    same = spelled(F.slice("words", F.col("at") + 1, 2)) == F.col("pair")
    found = F.when(F.col("pair").isNotNull(), same).otherwise(False)
    votes = joined.where(found | (F.col("at") == 0)).select(
        "doc_id", "n_words", *(F.when(found, F.col(c)).alias(c) for c in ("template", "label", "phrase", "n_pairs")),
        F.when(found, F.col("offset")).alias("offset"), F.when(found, F.col("at") - F.col("offset")).alias("diagonal"),
    )
    diagonals = votes.groupBy("doc_id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.max("label").alias("label"), F.max("phrase").alias("phrase"),
        F.max("n_pairs").alias("n_pairs"), F.collect_set("offset").alias("offsets"),
    )
    ordered = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(ordered) > max_shift)
    merged = (
        diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(ordered))
        .groupBy("doc_id", "template", "span")
        .agg(
            F.max("n_words").alias("n_words"), F.max("label").alias("label"), F.max("phrase").alias("phrase"),
            F.greatest(F.min("diagonal"), F.lit(0)).alias("start"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))) / F.max("n_pairs")).alias("share"),
        )
    )
    enough = F.col("label").isNotNull() & (F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(min_share))
    span = F.when(enough, F.struct("label", "phrase", "start", "share"))
    return merged.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list(span).alias("spans"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices in each document, with the labels they stand for."""
    found = license_spans(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["start"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
