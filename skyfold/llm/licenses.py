"""License phrases and notices in texts, by diagonal voting.

Texts and templates are lower-cased (A-Z) and taken as words of letters, digits
and non-ASCII characters.  Spark joins the hashes of all runs of ``GRAM_WORDS``
words of every text to their positions in the templates.  A match votes for the
diagonal "place in the text minus place in the template", which is where the
template would begin.

- A phrase stands where all its runs vote for one diagonal: its words are
  consecutive there.
- A longer notice may have words added or missing, which moves the rest to a
  neighbouring diagonal.  Neighbouring diagonals with several votes are merged,
  and the span counts if it covers enough of the notice.

Every match is verified: its words are compared with the template's.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

GRAM_WORDS = 2
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: The usual notices of common licenses, by label.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense",
}
#: Words by which two matches of one notice may be shifted, votes a diagonal needs, and the share of a notice that must be covered.
SLACK_WORDS, MIN_VOTES, MIN_SHARE = 6, 2, 0.7
#: Texts whose words are held at once.
SLICE_ROWS = 500

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def gram_hashes(found: list[bytes], size: int = GRAM_WORDS) -> np.ndarray:
    """A rolling hash for every run of ``size`` words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    count = max(0, len(found) - size + 1)
    total = np.zeros(count, np.uint64)
    for n in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[n:n + count]
    return total.view(np.int64)


def template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """label, exact, grams (of the template), place, gram: a row for every run of words of the given templates."""
    rows = []
    for texts, exact in ((phrases.items(), True), (((text, label) for label, text in notices.items()), False)):
        for text, label in texts:
            grams = gram_hashes(words(text.encode())).tolist()
            if not grams:
                raise ValueError(f"a template needs {GRAM_WORDS} words at least: {text!r}")
            found = [word.decode() for word in words(text.encode())]
            rows += [(text, label, exact, len(grams), place, gram, found[place:place + GRAM_WORDS]) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "template string, label string, exact boolean, grams int, place int, known long, run array<string>")


def license_spans(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, text_col: str = "text", id_col: str = "doc_id",
) -> DataFrame:
    """The spans of every text: row (a number for each row of ``docs``), ``id_col``, n_words, label, exact, first_word, share.

    ``share`` is how much of the template is there, 1 for phrases.  Every row of
    ``docs`` has one more row without a label, so that texts without a license
    are there too.  A null text counts as empty.
    """
    slim = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            found = [words(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            grams = [gram_hashes(w) for w in found]
            ends = np.cumsum([0, *map(len, grams)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *grams]))
            flat = pa.array([word for w in found for word in w], pa.binary()).cast(pa.string())
            texts = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), flat)
            yield pa.record_batch([batch["row"], batch["id"], texts, lists], names=schema.names)

    schema = T.StructType([*slim.schema.fields[:2], T.StructField("words", T.ArrayType(T.StringType())), T.StructField("hashes", T.ArrayType(T.LongType()))])
    # A last run without a hash keeps texts in which nothing is found.
    runs = F.array_append("hashes", F.lit(None).cast("long"))
    grams = slim.mapInArrow(hashed, schema).select("row", "id", "words", F.posexplode(runs).alias("at", "gram"))
    # The templates are the caller's, a few words each, so they fit every task.
    # Equal hashes vote only if the words behind them are equal too.
    same = (F.col("gram") == F.col("known")) & (F.slice("words", F.col("at") + 1, GRAM_WORDS) == F.col("run"))
    joined = grams.join(F.broadcast(template_grams(docs.sparkSession, phrases, notices)), same, "left")
    votes = joined.where("template is not null or gram is null").withColumn("n_words", F.size("words").cast("long")).groupBy(
        "row", "id", "n_words", "template", "label", "exact", "grams", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"))

    enough = F.when(F.col("exact"), F.col("grams")).otherwise(F.least(F.lit(MIN_VOTES), "grams"))
    matched = votes.where(F.col("template").isNull() | (F.size("places") >= enough))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK_WORDS)
    spans = matched.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy("row", "id", "n_words", "template", "label", "exact", "grams", "span").agg(
        F.greatest(F.min("diagonal"), F.lit(0)).cast("long").alias("first_word"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered")
    )
    columns = ["row", "id", "n_words", "label", "exact", "first_word", "share"]
    spans = spans.withColumn("share", F.col("covered") / F.col("grams")).where(F.col("share").isNull() | (F.col("share") >= MIN_SHARE)).select(columns)
    return spans.withColumnRenamed("id", id_col)


def license_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **templates) -> DataFrame:
    """Per row its words, the places of phrases (count, first and last word), the labels of phrases and of all spans, and the best share."""
    spans = license_spans(docs, text_col=text_col, id_col=id_col, **templates)
    exact = lambda column: F.when(F.col("exact"), F.col(column))
    labels = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return spans.groupBy("row", id_col, "n_words").agg(
        F.count(exact("label")).alias("n_base"), F.min(exact("first_word")).alias("first_word"), F.max(exact("first_word")).alias("last_word"),
        labels(exact("label")).alias("base_labels"), labels(F.col("label")).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")
