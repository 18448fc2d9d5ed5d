"""Finding licence phrases and notices in documents with a positional index of rare words.

Each template, a phrase or the opening words of a notice, is known by its words
that the fewest documents have, and by their positions in it.  Only those words
are looked up in a document.  A hit says where the template would have to begin;
hits that agree on that are a place, and there the document's words are
compared with the template and searched for its mandatory phrases.

Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
The templates are a parameter of fixed size, so the index is always broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.llm.decontamination import BETWEEN_WORDS, LOWER, UPPER
from lapforge.llm.rows import KEY, row_key
from lapforge.sources.storage import materialize, run_folder


class Template(NamedTuple):
    """A licence text: its words, the phrases that must be among them, and whether every word must be in place."""

    label: str
    words: str
    phrases: tuple[str, ...] = ()
    exact: bool = False


# The words with which common licence notices begin, and the phrases that tell them apart.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files", ("permission is hereby granted",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license", ("apache license version 2", "except in compliance")),
    Template("gpl", "licensed under the gnu general public license version", ("gnu general public license",)),
    Template("lgpl", "licensed under the gnu lesser general public license version", ("gnu lesser general public license",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
             ("creative commons attribution noncommercial",)),
)
# The share of a notice's words that must be in place.
LEAST_SHARE = 0.5
# A template is looked up by one word in so many, by two at least and by sixty at most.
WORDS_PER_LOOKUP, MOST_LOOKUPS = 3, 60


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _lookups(templates: tuple[Template, ...], having: dict[str, int]) -> list[tuple[str, int, int, int, int]]:
    """(word, template, its position, bit, number of bits) for the rarest words of every template that can occur at all."""
    rows = []
    for nth, template in enumerate(templates):
        words = template.words.split()
        needed = " ".join(template.phrases).split() + (words if template.exact else [])
        if not all(having.get(w) for w in needed):
            continue
        places = sorted((having.get(w, 0), w, at) for at, w in enumerate(words) if having.get(w))
        places = places[:min(MOST_LOOKUPS, max(2, len(words) // WORDS_PER_LOOKUP))]
        rows += [(w, nth, at, bit, len(places)) for bit, (_, w, at) in enumerate(places)]
    return rows


def license_places(docs: DataFrame, templates: tuple[Template, ...], having: dict[str, int]) -> DataFrame:
    """(id, hash, template, start, share): where each template stands in the documents, and the share of its words in place.

    ``template`` is its position in ``templates`` and ``start`` the number of
    the place's first word, from 0.  ``having`` is the number of documents with
    each word of the templates.  The key is that of ``rows.row_key``.
    """
    spark = docs.sparkSession
    index = spark.createDataFrame(_lookups(templates, having), "word string, template int, at int, bit int, bits int")
    texts = spark.createDataFrame(
        [(i, t.words.split(), [*t.phrases], 1.0 if t.exact else LEAST_SHARE) for i, t in enumerate(templates)],
        "template int, expected array<string>, phrases array<string>, least double",
    )
    index = index.join(texts.select("template", F.size("expected").alias("size")), "template")
    words = docs.select(*row_key(), _words("text").alias("words")).select("*", F.posexplode("words").alias("pos", "found"))
    start = F.col("pos") - F.col("at")
    hits = words.join(F.broadcast(index), F.lower("found") == F.col("word")).filter(start >= 0).select(
        *KEY, "template", start.alias("start"), "bits", F.expr("shiftleft(1L, bit)").alias("bit"),
        F.translate(F.array_join(F.slice("words", start + 1, F.col("size")), " "), UPPER, LOWER).alias("there"),
    )
    places = hits.groupBy(*KEY, "template", "start").agg(
        F.bit_count(F.bit_or("bit")).alias("met"), F.first("bits").alias("bits"), F.first("there").alias("there")
    ).filter(F.col("met") >= LEAST_SHARE * F.col("bits")).join(F.broadcast(texts), "template")
    in_place = F.size(F.filter(F.zip_with(F.split("there", " "), "expected", lambda a, b: a == b), lambda same: same))
    whole = F.forall("phrases", lambda phrase: F.contains(F.concat(F.lit(" "), "there", F.lit(" ")), F.concat(F.lit(" "), phrase, F.lit(" "))))
    places = places.withColumn("share", in_place / F.size("expected"))
    return places.filter(whole & (F.col("share") >= F.col("least"))).select(*KEY, "template", "start", "share")


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, the places of ``phrases`` and the labels of all licences found.

    ``phrases`` maps a phrase of lower-case words to its label; every place where
    its words stand side by side counts in ``n_base``, the first and last of them
    begin at the words ``first_word`` and ``last_word`` (from 0, else null), and
    ``base_labels`` are their labels.  ``labels`` holds those of ``notices`` too,
    and ``score`` is the largest share of a template's words found in place, 0
    without any.  One row per input row; a null text has no words.
    """
    spark = docs.sparkSession
    templates = (*[Template(label, phrase, exact=True) for phrase, label in phrases.items()], *notices)
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    words = F.transform(_words("text"), F.lower)
    known = docs.select("doc_id", *row_key(), F.size(_words("text")).cast("long").alias("n_words"),
                        F.array_intersect(words, F.lit(vocabulary)).alias("licence_words"))
    known = materialize(known, run_folder(spark, "licence-words"))
    having = dict(known.select(F.explode("licence_words").alias("word")).groupBy("word").agg(F.count(F.lit(1))).collect())

    labels = spark.createDataFrame([(i, t.label, i < len(phrases)) for i, t in enumerate(templates)], "template int, label string, base boolean")
    places = license_places(docs, templates, having).join(F.broadcast(labels), "template")
    base = F.when(F.col("base"), F.col("start"))
    found = places.groupBy(*KEY).agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("share").alias("score"),
    )
    joined = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c)
    return known.join(found, KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
