"""Licenses named or quoted in documents.

Every two neighbouring words of a document are joined with those of known
passages. A match votes for a diagonal: the place in the document where the
passage would begin. A quoted passage gathers its votes on one diagonal, or on
a few neighbouring ones where words were added or left out, while chance matches
scatter. All of it is DataFrame work; only votes are shuffled, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinlog.llm.expressions import ascii_lower_matches

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names of licenses, found where their words stand side by side.
NAMES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]
#: Further names, and what the licenses ask to be put into files and copies.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4.0 international license"),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Votes of a passage are the bits of one long.
PASSAGE_WORDS = 60
#: Diagonals at most this many words apart belong to one quote.
DRIFT = 4


def _passages(spark: SparkSession, names: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row for each word pair of each passage. Longer texts are cut into
    passages that share a word, so that no pair is lost."""
    rows = []
    for named, label, text in [*((True, *x) for x in names), *((False, *x) for x in notices)]:
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        for at in range(0, len(words) - 1, PASSAGE_WORDS - 1):
            part, passage = words[at : at + PASSAGE_WORDS], (rows[-1][0] + 1 if rows else 0)
            rows += [(passage, named, label, len(part) - 1, i, *part[i : i + 2]) for i in range(len(part) - 1)]
    table = spark.createDataFrame(rows, "passage int, named boolean, label string, pairs int, i int, a string, b string")
    return table.withColumn("pair", F.xxhash64("a", "b"))


def find_licenses(
    documents: DataFrame,
    names: Sequence[tuple[str, str]] = NAMES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    id: str = "doc_id",
    text: str = "text",
    min_share: float = 0.75,
) -> DataFrame:
    """Returns ``id``, ``n_words`` and ``licenses`` for each document.

    ``names`` and ``notices`` are pairs of a label and a text of two words or
    more. A name must stand word for word; of a notice, ``min_share`` of its
    neighbouring word pairs must stand in order, with few words between them.
    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. ``licenses`` holds ``start`` and ``end`` (words from 0, end
    exclusive), ``label``, ``named`` (found by a name) and ``share`` (of the
    passage's word pairs), in the order of the text.

    Null and empty texts have 0 words and no licenses. Texts are read whole,
    however long. Rows equal in id and text give one row; an id with several
    texts gives one row for each. Other columns are left out, and an empty table
    gives an empty result.
    """
    known = _passages(documents.sparkSession, names, notices)
    key = ["id", "text_hash", "n_words"]
    words = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), ascii_lower_matches(F.col(text), WORD).alias("w"))
    both = F.arrays_zip("w", F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))).alias("next"))
    pairs = words.select("id", "text_hash", F.size("w").cast("long").alias("n_words"), F.posexplode_outer(both).alias("at", "two"))
    pairs = pairs.select(*key, "at", F.col("two.w").alias("x"), F.col("two.next").alias("y")).withColumn("pair", F.xxhash64("x", "y"))
    same = (pairs["pair"] == known["pair"]) & (F.col("x") == F.col("a")) & (F.col("y") == F.col("b"))
    # The first row of a document stays without a match, so that no document is lost.
    votes = pairs.join(F.broadcast(known), same, "left").where("passage IS NOT NULL OR at IS NULL OR at = 0")

    passage = ["passage", "named", "label", "pairs"]
    diagonals = votes.groupBy(*key, *passage, (F.col("at") - F.col("i")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, i))").alias("seen"), F.min("at").alias("start"), (F.max("at") + 2).alias("end")
    )
    # A quote's diagonals hold more than a chance pair or two of a long notice.
    # Other votes go, but for those that stand for a document as its first row.
    quoted = F.col("passage").isNotNull() & (F.bit_count("seen") * 8 >= F.col("pairs"))
    strong = diagonals.where(quoted | F.col("start").isNull() | (F.col("start") == 0)).withColumn("passage", F.when(quoted, F.col("passage"))).repartition("id", "text_hash")
    along = Window.partitionBy("id", "text_hash", "passage").orderBy("diagonal")
    apart = F.col("named") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    quotes = (
        strong.withColumn("apart", apart.cast("int"))
        .withColumn("quote", F.sum("apart").over(along))
        .groupBy(*key, *passage, "quote")
        .agg(F.bit_count(F.expr("bit_or(seen)")).alias("found"), F.min("start").alias("start"), F.max("end").alias("end"))
    )
    share = F.col("found") / F.col("pairs")
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "label", "named", share.alias("share"))
    enough = F.col("passage").isNotNull() & (share >= F.when(F.col("named"), 1.0).otherwise(min_share))
    found = quotes.groupBy(*key).agg(F.sort_array(F.collect_list(F.when(enough, span))).alias("licenses"))
    return found.select(F.col("id").alias(id), "n_words", "licenses")
