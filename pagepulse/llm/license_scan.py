"""Find licences by the places of their rarest words, with Spark functions alone.

Each phrase is known by its two words that the fewest documents hold. Where
both stand at the distance that the phrase asks for, the phrase's other words
are checked. A whole licence text is known by its rarest words and their places
in it: each such word in a document says where the licence would begin. Where
most of them agree, but for a few words put in or left out, the licence's key
phrases decide. Everything happens inside a document's row.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.license_texts import KEY_PHRASES, LICENSE_TEXTS

#: Phrases that prove a licence, and its label. No word has a k: the Kelvin sign would pass for it.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "all rights reserved": "reserved",
}
#: Rare words by which a licence text is known, the share of them that must agree,
#: and by how many words the beginnings may differ that they point to.
TEXT_WORDS = 12
AGREEING = 0.6
SLACK = 12
#: Every run of these is a gap between words: ASCII other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words in lower case, with an empty one where a text begins or ends in a gap."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), GAPS)


def _single_words(texts: dict[str, str]) -> dict[str, dict[str, int]]:
    """For each text the long words that it has once, and their places in it, counted in words."""
    found = {}
    for label, text in texts.items():
        words = [w for w in re.split(GAPS, text.lower()) if w]
        found[label] = {w: n for n, w in enumerate(words) if len(w) > 5 and words.count(w) == 1}
    return found


def _text_strength(places: Column, words: Column, known: dict[str, int]) -> Column:
    """The share of a text's rare words that agree on where it begins, given the words' places in it.

    Beginnings are compared in strips of twice the slack that overlap by half.
    Each strip counts a word once, so the work grows with the places, not with their pairs.
    """
    order = F.array(*map(F.lit, known))
    at = F.array(*map(F.lit, known.values()))
    hits = F.filter(F.transform(places, lambda i: F.struct(i.alias("i"), F.array_position(order, F.get(words, i)).cast("int").alias("w"))), lambda h: h["w"] > 0)
    strip = lambda h: F.floor((h["i"] - F.get(at, h["w"] - 1)) / SLACK)
    votes = F.flatten(F.transform(hits, lambda h: F.array(*[F.struct((strip(h) + n).alias("strip"), h["w"].alias("w")) for n in (0, 1)])))
    start = F.struct(F.lit(None).cast("long").alias("strip"), F.lit(0).alias("n"), F.lit(0).alias("best"))

    def count(state: Column, vote: Column) -> Column:
        n = F.when(state["strip"] == vote["strip"], state["n"] + 1).otherwise(1)
        return F.struct(vote["strip"].alias("strip"), n.alias("n"), F.greatest(state["best"], n).alias("best"))

    return F.aggregate(F.array_sort(F.array_distinct(votes)), start, count, lambda state: state["best"] / F.lit(float(len(known))))


def rare_words(docs: DataFrame, phrases: list[str]) -> tuple[dict[str, float], int]:
    """The inverse document frequency of each word of the phrases."""
    vocabulary = sorted({w for p in phrases for w in p.split()})
    listed = F.array(*map(F.lit, vocabulary))
    held = docs.select(F.explode(F.concat(F.array_intersect(_words(F.col("text")), listed), F.array(F.lit("")))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())  # a row for each word of the phrases at most
    total = counts.get("", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in vocabulary}, total


def license_notices(docs: DataFrame, more: dict[str, str] = MORE_PHRASES, texts: dict[str, str] = LICENSE_TEXTS) -> DataFrame:
    """One row per document with the licences that it names or contains.

    Columns: doc_id, n_words, n_base (places of ``BASE_PHRASES``), first_word and
    last_word (the first and last of these places, counted in words from 0; null
    without any), base_labels, labels (with those of ``more`` and ``texts``; both
    distinct, sorted and comma-joined), score. The score is the share of the best
    phrase's weight that stands in place: 1 for a whole phrase, less where only
    its rarest words match, 0 for none; or the share of a text's rare words that do. Null and empty texts have no words; repeated
    rows are judged one by one. The documents are read twice: for the word
    frequencies, and for the places.
    """
    phrases = BASE_PHRASES | more
    single = _single_words(texts)
    keys = {p: label for label in texts for p in KEY_PHRASES[label]}
    weight, _ = rare_words(docs, [*phrases, *keys, *[w for words in single.values() for w in words]])
    known = {label: {w: words[w] for w in sorted(words, key=lambda w: (-weight[w], words[w]))[:TEXT_WORDS]} for label, words in single.items()}
    anchors = {}
    for phrase in [*phrases, *keys]:
        words = phrase.split()
        anchors[phrase] = sorted(range(len(words)), key=lambda i: (-weight[words[i]], i))[:2]
    anchor_words = sorted({p.split()[i] for p, two in anchors.items() for i in two} | {w for words in known.values() for w in words})

    # each document's words are split once: a generated row can't be merged into what uses it
    split = docs.select("doc_id", F.inline(F.array(F.struct(_words(F.col("text")).alias("words")))))
    last = F.size("words") - 1
    places = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("words", i).isin(anchor_words))
    placed = split.select(
        "doc_id",
        "words",
        (F.get("words", F.lit(0)) == "").cast("int").alias("lead"),
        ((last > 0) & (F.get("words", last) == "")).cast("int").alias("trail"),
        F.inline(F.array(F.struct(places.alias("places")))),
    )

    def starts(phrase: str) -> tuple[Column, Column]:
        """Where both rarest words fit, and where the whole phrase stands."""
        words = phrase.split()
        one, other = anchors[phrase]
        fits = F.transform(
            F.filter("places", lambda i: (F.get("words", i) == words[one]) & (F.get("words", i + (other - one)) == words[other])),
            lambda i: i - one,
        )
        whole = F.filter(fits, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(words)) == F.array(*map(F.lit, words))))
        return fits, whole

    def text_found(label: str) -> Column:
        """The agreement of a licence text's rare words, 0 unless enough agree and its key phrases are there."""
        share = _text_strength(F.col("places"), F.col("words"), known[label])
        complete = [F.size(starts(p)[1]) > 0 for p in KEY_PHRASES[label]]
        return F.when(reduce(Column.__and__, complete), F.when(share >= AGREEING, share)).otherwise(0.0)

    found = {p: starts(p) for p in phrases}
    some = F.size("places") > 0
    none = F.array().cast("array<int>")
    matched = placed.select(
        "doc_id",
        (F.size("words") - F.col("lead") - F.col("trail")).cast("long").alias("n_words"),
        "lead",
        *[F.when(some, whole).otherwise(none).alias(f"whole_{n}") for n, (_, whole) in enumerate(found.values())],
        *[F.when(some, F.size(fits) > 0).otherwise(False).alias(f"fits_{n}") for n, (fits, _) in enumerate(found.values())],
        *[F.when(some, F.coalesce(text_found(label), F.lit(0.0))).otherwise(0.0).alias(f"text_{n}") for n, label in enumerate(texts)],
    )
    base = F.array_sort(F.concat(*[f"whole_{n}" for n in range(len(BASE_PHRASES))]))

    def labels(count: int, more: list[Column] = []) -> Column:
        named = more + [F.when(F.size(f"whole_{n}") > 0, F.lit(label)) for n, label in enumerate(list(phrases.values())[:count])]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))), ",")

    def strength(n: int, phrase: str) -> Column:
        total = sum(weight[w] for w in phrase.split())
        part = sum(weight[phrase.split()[i]] for i in anchors[phrase]) / total
        return F.when(F.size(f"whole_{n}") > 0, F.lit(1.0)).when(F.col(f"fits_{n}"), F.lit(part)).otherwise(0.0)

    at = lambda place: (place - F.col("lead")).cast("long")
    return matched.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        at(F.get(base, F.lit(0))).alias("first_word"),
        at(F.get(base, F.size(base) - 1)).alias("last_word"),
        labels(len(BASE_PHRASES)).alias("base_labels"),
        labels(len(phrases), [F.when(F.col(f"text_{n}") > 0, F.lit(label)) for n, label in enumerate(texts)]).alias("labels"),
        F.greatest(*[strength(n, p) for n, p in enumerate(phrases)], *[F.col(f"text_{n}") for n in range(len(texts))]).alias("score"),
    )
