"""Find licence texts and notices with a positional index of their rarest words.

Each template is looked up by its words with the highest inverse document
frequency in the given documents.  Where these stand at the distances that the
template has them, a candidate begins; it counts if the template's key phrase is
complete and at least `least_share` of the template's words are in place.

The templates are constants of this module, so the index fits in the query plan
and documents are read in place, without a join.  Null and empty texts have no
words and no licence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import plain_words


@dataclass(frozen=True)
class Template:
    """label, words in lower case, the phrase that must be complete, and whether it is a short notice counted by place."""

    label: str
    text: str
    key: str = ""
    notice: bool = False


#: Short notices whose places are counted.
NOTICES = [
    Template("mit", "under the mit license", notice=True),
    Template("apache-2", "apache license version 2", notice=True),
    Template("cc-by-nc", "cc by nc", notice=True),
]
#: Passages of common licences, and the notices that place a work under them. A bare name
#: is not enough where other licences mention it, as GPL 3 does with its sister licences.
PASSAGES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    Template("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    Template("lgpl", "gnu lesser general public license version"),
    Template("lgpl", "gnu lesser general public license as published by the free software foundation"),
    Template("lgpl", "under the gnu lesser general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license"),
    Template("agpl", "gnu affero general public license version"),
    Template("agpl", "gnu affero general public license as published by the free software foundation"),
    Template("agpl", "under the gnu affero general public license"),
    Template("agpl", "under the terms of the gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("mpl-2", "mozilla public license v 2 0"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
]
_ANCHORS = 2


def rarest_words(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each of the given words stands."""
    found = docs.select(F.explode(F.array_intersect(plain_words(F.col(text_col)), F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: counts.get(w, 0) for w in vocabulary}


def find_licenses(docs: DataFrame, templates: list[Template] = NOTICES + PASSAGES, text_col: str = "text",
                  least_share: float = 0.8) -> DataFrame:
    """`docs` with n_words and licenses: an array of (label, notice, start word, share of words in place)."""
    words = [t.text.split() for t in templates]
    frequency = rarest_words(docs, sorted({w for ws in words for w in ws}), text_col)
    postings, shapes, anchored = [], [], []
    for n, (t, ws) in enumerate(zip(templates, words)):
        anchors = sorted(set(ws), key=lambda w: (frequency[w], w))[:_ANCHORS]
        postings += [(w, n, at) for at, w in enumerate(ws) if w in anchors]
        key = (t.key or t.text).split()
        start = next(i for i in range(len(ws)) if ws[i:i + len(key)] == key)
        shapes.append(F.struct(F.lit(t.label).alias("label"), F.lit(t.notice).alias("notice"), F.array(*map(F.lit, ws)).alias("words"),
                               F.array(*map(F.lit, key)).alias("key"), F.lit(start).alias("key_at")))
        anchored.append(sum(w in anchors for w in ws))
    index = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(n).alias("t"), F.lit(at).alias("at")) for w, n, at in postings])
    rare = F.array(*[F.lit(w) for w in sorted({w for w, _, _ in postings})])

    at_word = docs.select("*", plain_words(F.col(text_col)).alias("_w"))
    placed = at_word.select("*", F.when(F.arrays_overlap("_w", rare), F.filter(F.transform("_w", lambda x, i: F.when(
        F.array_contains(rare, x), F.struct(x.alias("word"), i.alias("i")))), lambda x: x.isNotNull())).alias("_rare"))
    # a candidate is one number, template and start, so that equal ones meet by sorting
    begun = placed.select("*", F.sort_array(F.flatten(F.transform("_rare", lambda r: F.transform(
        F.filter(index, lambda p: (p["word"] == r["word"]) & (p["at"] <= r["i"])),
        lambda p: F.shiftleft(p["t"].cast("long"), 32) + r["i"] - p["at"])))).alias("_begun"))
    single = [n for n, ws in enumerate(anchored) if ws < _ANCHORS]
    joint = begun.select("*", F.array_distinct(F.filter(F.zip_with("_begun", F.slice("_begun", 2, F.greatest(F.size("_begun"), F.lit(1))), lambda c, d: F.when(
        (c == d) | F.shiftright(c, 32).isin(single), c)), lambda c: c.isNotNull())).alias("_joint"))

    def judged(c):
        start = c.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        shape = F.array(*shapes)[F.shiftright(c, 32).cast("int")]
        there = F.slice("_w", start + 1, F.size(shape["words"]))
        same = F.size(F.filter(F.zip_with(there, shape["words"], lambda a, b: a == b), lambda x: x))
        whole = F.slice("_w", start + shape["key_at"] + 1, F.size(shape["key"])) == shape["key"]
        return F.struct(shape["label"].alias("label"), shape["notice"].alias("notice"), start.cast("long").alias("start"),
                        F.when(whole, same / F.size(shape["words"])).otherwise(0.0).alias("share"))

    found = joint.select(*docs.columns, F.size("_w").cast("long").alias("n_words"),
                         F.filter(F.transform("_joint", judged), lambda m: m["share"] >= least_share).alias("licenses"))
    return found.withColumn("licenses", F.coalesce("licenses", F.array().cast(found.schema["licenses"].dataType)))
