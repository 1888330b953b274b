"""Finding license notices by diagonal voting.

The rolling word trigrams of every text are joined to the positions of the
same trigrams in the license templates.  A hit at text position p and template
position q votes for the diagonal p - q: an exact copy puts all its votes on
one diagonal, a copy with words added or left out spreads them over
neighbouring ones.  Neighbouring diagonals are merged, and a span counts if
enough of the template's trigrams stand in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.llm.tables import read_corpus

GRAM = 3
MAX_SHIFT = 3
MIN_COVERAGE = 0.6
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short notices that count only word for word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Customary notices, of which a span may miss or add some words.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"],
    "gpl": ["this work is licensed under the gnu general public license version 3",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc-by-sa": ["this work is licensed under a creative commons attribution sharealike 4 0 international license"],
}
# Trigrams that a span must have, by notice: the Lesser and the Affero GPL share all other words of this one.
NEEDED = {NOTICES["gpl"][1]: "gnu general public"}


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters; letters in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), lambda word: word != "")


def gram_at(words: Column, place: Column) -> Column:
    """Hash of the trigram that starts at ``place``, counted from 0."""
    return F.xxhash64(*[F.get(words, place + i) for i in range(GRAM)])


def template_grams(spark: SparkSession) -> DataFrame:
    """One row per trigram of every template: gram, label, exact, template, needed, size, q."""
    rows = [(label, True, text, None) for label, text in PHRASES.items()]
    for label, texts in NOTICES.items():
        for text in texts:
            needed = text[: text.index(NEEDED[text])].count(" ") if text in NEEDED else None
            rows.append((label, False, text, needed))
    templates = spark.createDataFrame(rows, "label string, exact boolean, template string, needed int")
    templates = templates.withColumn("words", F.split("template", " "))
    places = templates.withColumn("size", F.size("words") - GRAM + 1).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    return places.select(
        gram_at(F.col("words"), F.col("q")).alias("gram"),
        F.slice("words", F.col("q") + 1, GRAM).alias("gram_words"), "label", "exact", "template", "needed", "size", "q",
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License labels of each row of (doc_id, text).

    Returns doc_id, n_words, n_base (places of the exact phrases), first_word
    and last_word (their first and last start), base_labels, labels and score,
    the best share of a template that was found.  A null text has no words.
    Rows that share a doc_id, or have none, are reported as one.
    """
    grams = template_grams(documents.sparkSession).cache()
    known = [row["gram"] for row in grams.select("gram").distinct().collect()]
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    # Only trigrams that some template has leave the row that holds the text.
    places = F.when(
        F.size("words") >= GRAM,
        F.filter(F.sequence(F.lit(0), F.size("words") - GRAM), lambda p: gram_at(F.col("words"), p).isin(known)),
    )
    hits = words.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", F.explode_outer(places).alias("p"))
    hits = hits.select(
        "doc_id", "n_words", "p", gram_at(F.col("words"), F.col("p")).alias("gram"),
        F.slice("words", F.coalesce("p", F.lit(0)) + 1, GRAM).alias("gram_words"),
    )
    # Joined on the words too, which verifies the hash.
    votes = hits.join(F.broadcast(grams), ["gram", "gram_words"], "left")
    diagonals = votes.groupBy(
        "doc_id", "template", "label", "exact", "needed", "size", (F.col("p") - F.col("q")).alias("diagonal")
    ).agg(
        F.max("n_words").alias("n_words"), F.collect_set("q").alias("covered")
    )
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    new_span = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT, F.lit(True))
    spans = diagonals.withColumn("span", F.sum(new_span.cast("int")).over(order)).groupBy(
        "doc_id", "template", "label", "exact", "needed", "size", "span"
    ).agg(
        F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"),
        F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"),
    )
    share = F.size("covered") / F.col("size")
    phrase = F.col("exact") & (share == 1)
    complete = F.col("needed").isNull() | F.array_contains("covered", F.col("needed"))
    notice = ~F.col("exact") & (share >= MIN_COVERAGE) & complete

    def joined(column: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.when(phrase | notice, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(phrase | notice, share)), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
