"""Finding license notices: set phrases, and passages that hold most words of a notice.

Words are runs of letters, digits and characters outside ASCII, with A-Z read as a-z. The second
part is an exact set-similarity join of passages of all documents with the notices (``NOTICES``).
A run of words matches a notice if it is at most a quarter longer, has at least 80 % of the
notice's distinct words, and holds the phrases that tell this license and version from others.

Passages go over line breaks and overlap, so that each run lies whole in one of them. Only those with
the first word of such a phrase are joined. Words are ordered by how many of these passages have
them, the rarest first. A passage that shares enough words with a notice shares one of the first few
of each in that order, so only these are compared. The number of words, and the words left behind the
shared one, rule out most other pairs before the runs in the passage are looked at.

Everything runs in Spark's own functions. Defined results: a null or empty text has no words; ``mit``
and ``bsd`` stand for all licenses with their opening sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.workspace import saved

#: Phrases by the label they stand for.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
_GPL = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
#: Usual wordings of license notices: label, text, and the phrases that a match must hold. The first word of the first phrase should be rare.
NOTICES = [
    ("agpl-3.0", _GPL.format("Affero ", "3"), ["gnu affero general public license", "version 3"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("apache-2.0", "Apache License Version 2.0, January 2004", ["apache license version 2 0"]),
    ("bsd", "Released under the BSD License", ["bsd license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ["redistribution and use in source and binary forms"]),
    ("cc-by-4.0", "Licensed under the Creative Commons Attribution 4.0 International License", ["creative commons attribution 4 0"]),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-nc-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License", ["creative commons attribution noncommercial 4 0"]),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", ["gnu general public license version 2"]),
    ("gpl-2.0", _GPL.format("", "2"), ["gnu general public license", "version 2"]),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license version 3"]),
    ("gpl-3.0", _GPL.format("", "3"), ["gnu general public license", "version 3"]),
    ("lgpl-2.1", _GPL.format("Lesser ", "2.1"), ["gnu lesser general public license", "version 2 1"]),
    ("lgpl-3.0", _GPL.format("Lesser ", "3"), ["gnu lesser general public license", "version 3"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["obtaining a copy of this software"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license v 2 0"]),
]
CONTAINMENT = 0.8

_UPPER = "".join(map(chr, range(0x41, 0x5B)))
_BETWEEN = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _plain(text: Column) -> Column:
    """The text with A-Z as a-z, and spaces for everything between words."""
    return F.translate(text, _UPPER + _BETWEEN, _UPPER.lower() + " " * len(_BETWEEN))


def _places(words: Column, phrase: str) -> Column:
    """The numbers of the words at which the phrase stands."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))

    def stands(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    has_all = F.size(words) >= len(parts)
    for part in parts:
        has_all = has_all & F.array_contains(words, part)
    return F.when(has_all, F.filter(starts, stands)).otherwise(F.array().cast("array<int>"))


def _in_order(words: Column, counts: Column) -> Column:
    """Words from the rarest to the most frequent."""
    pairs = F.transform(words, lambda w: F.struct(F.coalesce(F.element_at(counts, w), F.lit(0)).alias("n"), w.alias("w")))
    return F.transform(F.array_sort(pairs), lambda p: p["w"])


def _fullest(has: Column, wants: Column, tells: Column, width: Column) -> Column:
    """Where the first of the phrases ``tells`` stands in ``has``, each with the most words of ``wants`` in a run around it that has all phrases."""
    first = F.split(tells[0], " ")
    places = F.filter(F.sequence(F.lit(0), F.size(has) - 1), lambda i: F.slice(has, i + 1, F.size(first)) == first)

    def shared(start: Column) -> Column:
        run = F.slice(has, start + 1, width)
        text = F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" "))
        whole = F.forall(tells, lambda phrase: F.contains(text, F.concat(F.lit(" "), phrase, F.lit(" "))))
        return F.when(whole, F.size(F.array_intersect(run, wants))).otherwise(0)

    starts = lambda i: F.sequence(F.greatest(i + F.size(first) - width, F.lit(0)), i)
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.array_max(F.transform(starts(i), shared)).alias("shared")))


def similar_passages(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """Where ``blocks`` (``row``, ``start``, ``text``, ``words``) hold enough of ``notices`` (``label``, ``words``, ``tells``, ``width``, ``least``), with the share."""
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = F.create_map(F.lit(""), F.lit(0), *(F.lit(x) for row in counts.collect() for x in row))  # no more than the notices' words
    blocks = blocks.withColumn("words", _in_order(F.col("words"), counts))
    notices = notices.withColumn("words", _in_order(F.col("words"), counts))
    fewest = F.lit(notices.agg(F.min("least")).first()[0])
    first = lambda df, least: F.slice(df["words"], 1, F.greatest(F.size(df["words"]) - least + 1, F.lit(0)))
    a = blocks.select("row", "start", "text", F.col("words").alias("has"), F.posexplode(first(blocks, fewest)).alias("at", "word"))
    b = notices.select("label", "tells", "width", "least", F.col("words").alias("wants"), F.posexplode(first(notices, F.col("least"))).alias("place", "word"))
    # the notices are few, and their words so common that joining by word would fill few partitions
    behind = F.least(F.size("has") - F.col("at"), F.size("wants") - F.col("place"))  # the shared word and those after it
    pairs = a.join(F.broadcast(b), (a["word"] == b["word"]) & (F.size("has") >= F.col("least")) & (behind >= F.col("least")))
    # of the words that a pair shares, only the first finds it
    pairs = pairs.where((F.size(F.array_intersect("has", "wants")) >= F.col("least")) & (F.array_intersect("has", "wants")[0] == a["word"]))
    found = pairs.select("row", "start", "label", "wants", "least", F.inline(_fullest(*map(F.col, ("text", "wants", "tells", "width")))))
    found = found.where("shared >= least").groupBy("row", (F.col("start") + F.col("at")).alias("word"), "label")
    return found.agg(F.max(F.col("shared") / F.size("wants")).alias("share"))


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str, list[str]]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_words``, the ``places`` of each phrase by label, and the ``matches`` with notices.

    A match has the number of the ``word`` where the notice's first telling phrase stands, its ``label`` and the ``share`` of its words.
    """
    spark = docs.sparkSession
    wanted = spark.createDataFrame(notices, "label string, text string, tells array<string>").withColumn("words", _words(_plain(F.col("text"))))
    wanted = wanted.select("label", "tells", F.ceil(F.size("words") / F.lit(containment)).cast("int").alias("width"), F.array_distinct("words").alias("words"))
    wanted = wanted.withColumn("least", F.ceil(F.size("words") * F.lit(containment)).cast("int"))
    known_words, widest = wanted.agg(F.array_distinct(F.flatten(F.collect_list("words"))), F.max("width")).first()
    vocabulary = F.array(*map(F.lit, known_words))
    leads = F.array(*map(F.lit, sorted({tells[0].split()[0] for *_, tells in notices})))

    rows = docs.select(F.col(id_col).alias("id"), _words(_plain(F.coalesce(F.col(text_col), F.lit("")))).alias("words"))
    starts = F.sequence(F.lit(0), F.size("words"), F.lit(widest))
    blocks = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, 2 * widest).alias("text")))
    rows = rows.select(
        "id",
        F.monotonically_increasing_id().alias("row"),
        F.size("words").cast("bigint").alias("n_words"),
        F.struct(*(_places(F.col("words"), phrase).alias(label) for label, phrase in PHRASES.items())).alias("places"),
        F.when(F.arrays_overlap("words", leads), F.filter(blocks, lambda x: F.arrays_overlap(x["text"], leads))).alias("blocks"),
    )
    rows = saved(rows, "license-words")
    blocks = rows.select("row", F.inline("blocks")).withColumn("words", F.array_intersect("text", vocabulary))
    matches = similar_passages(blocks, wanted)
    matches = matches.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("word", "label", "share"))).alias("matches"))
    return rows.drop("blocks").join(matches, "row", "left").drop("row")
