"""License notices in documents, by phrases and by an exact set-similarity join.

A notice matches where a stretch of the text, wrapped or not, holds a given share
of its words. The stretch may be twice as long as the notice, which leaves room for
names and comment signs but not for words scattered over a long text. Words are
ordered from the rarest to the commonest over all documents; a stretch that reaches
the share must hold one of the first few words of the notice in this order, so only
the surroundings of these rare words are joined with the notices.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import stored

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
SIGN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SIGN}]+"
#: Phrases whose words must follow each other, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Wording of common license notices, with their labels.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]
CONTAINMENT = 0.9
#: Words of text, for each word of a notice, among which the notice must stand.
SPREAD = 2


def phrase_pattern(phrases: list[str]) -> str:
    """A pattern for any of the phrases, whatever stands between its words."""
    return f"(?i)(?<![^{SIGN}])(?:{'|'.join(f'[{SIGN}]+'.join(p.split()) for p in phrases)})(?![^{SIGN}])"


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, sorted(words)))


def match_notices(texts: DataFrame, notices: list[tuple[str, str]], containment: float) -> DataFrame:
    """Stretches that hold at least `containment` of a notice's words: key, label, share.

    texts has `key`, `text` and `held`, the notice words in the text. Every notice
    in a text is found, with its largest share. In how many texts each notice word
    stands, a few dozen rows, is all that comes to the driver.
    """
    sets = [(label, set(notice.split()), SPREAD * len(notice.split())) for label, notice in notices]
    counts = {row[0]: row[1] for row in texts.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    ranks = {word: i for i, word in enumerate(sorted(set().union(*(words for _, words, _ in sets)), key=lambda w: (counts.get(w, 0), w)))}
    prefixes = []
    for number, (label, words, width) in enumerate(sets):
        ordered = sorted(ranks[w] for w in words)
        needed = math.ceil(containment * len(ordered) - 1e-9)
        prefixes += [(number, label, needed, width, rank, ordered) for rank in ordered[: len(ordered) - needed + 1]]
    wanted = texts.sparkSession.createDataFrame(prefixes, "number int, label string, needed int, width int, rank int, ranks array<int>")
    rank_of = F.create_map(*(F.lit(x) for pair in ranks.items() for x in pair))
    rare = _array([word for word, rank in ranks.items() if rank in {p[4] for p in prefixes}])
    widest = max(width for _, _, width in sets)
    words = texts.where("text is not null").select("key", F.split(F.lower("text"), f"[{SIGN}]+").alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(rare, w), i)), lambda i: i.isNotNull())
    # `before` words stand ahead of the rare one in its surroundings.
    before = lambda i: F.least(i, F.lit(widest - 1))
    around = F.transform(places, lambda i: F.struct(before(i).alias("before"), F.slice("words", i - before(i) + 1, before(i) + widest).alias("near")))
    probes = words.select("key", F.explode(around).alias("at")).select("key", "at.before", F.transform("at.near", lambda w: rank_of[w]).alias("near"))
    met = probes.withColumn("rank", F.get("near", F.col("before"))).join(F.broadcast(wanted), "rank")
    likely = met.where(F.size(F.array_intersect("near", "ranks")) >= F.col("needed"))
    starts = F.sequence(F.greatest(F.col("before") - F.col("width") + 1, F.lit(0)), F.col("before"))
    most = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("near", i + 1, F.col("width")), F.col("ranks")))))
    return likely.select("key", "label", "needed", most.alias("shared"), F.size("ranks").alias("all")).where("shared >= needed").select("key", "label", (F.col("shared") / F.col("all")).alias("share"))


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", *, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """License labels of every whole text.

    Returns key, n_words, n_base (places where the words of a phrase stand in
    order), first_word and last_word (the first words of the first and last such
    place, counted from 0; null without one), base_labels and labels (with those of
    matched notices), both distinct, sorted and joined by commas, and score (1 for a
    phrase, else the largest share of a notice found in one place, else 0). ASCII
    letters match in any case. A null text counts as empty. Keys are unique; other
    columns are left out. Texts are read once; of those with all the words that a
    notice needs, the text is kept for a look at where they stand.
    """
    sets = [set(notice.split()) for _, notice in notices]
    phrase_words = {p: set(p.split()) for p in phrases}
    vocabulary = sorted(set().union(*sets, *phrase_words.values()))
    holds = lambda words, needed: F.size(F.array_intersect("held", _array(list(words)))) >= needed
    either = lambda conditions: reduce(Column.__or__, conditions, F.lit(False))

    split = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("words", F.split(F.lower("text"), f"[{SIGN}]+"))
    ends = F.when(F.col("words")[0] == "", 1).otherwise(0) + F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    counted = split.select("key", "text", (F.size("words") - ends).cast("long").alias("n_words"), F.array_intersect("words", _array(vocabulary)).alias("held"))
    likely = counted.withColumn("phrased", either(holds(words, len(words)) for words in phrase_words.values()))

    anywhere = phrase_pattern(list(phrases))
    place = lambda lead: F.when(F.col("phrased") & F.col("text").rlike(anywhere), F.regexp_count(F.regexp_extract("text", f"(?s)^({lead}){anywhere}", 1), F.lit(WORD))).cast("long")
    labels = F.array(*(F.when(F.col("text").rlike(phrase_pattern([p])), label) for p, label in phrases.items()))
    noticed = either(holds(words, math.ceil(containment * len(words) - 1e-9)) for words in sets)
    found = stored(likely.select(
        "key", "n_words", "held", F.when(F.col("phrased"), F.regexp_count("text", F.lit(anywhere))).otherwise(0).cast("long").alias("n_base"),
        place(".*?").alias("first_word"), place(".*").alias("last_word"),
        F.when(F.col("phrased"), F.array_compact(labels)).otherwise(F.array().cast("array<string>")).alias("base"), F.when(noticed, F.col("text")).alias("text"),
    ), "licenses")
    matched = match_notices(found, notices, containment).groupBy(F.col("key").alias("_key")).agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    return found.join(matched, F.col("key") == F.col("_key"), "left").select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", _join_labels(F.col("base")).alias("base_labels"),
        _join_labels(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
