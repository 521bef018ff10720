"""Finds licence notices in texts with a positional index of rare licence words.

Licence names are found as plain phrases. Beyond those, each template of a notice
is indexed by the words of it that are rarest in the corpus, with their positions.
Where words of a text meet template words, the difference of the positions says
where the template would start; a notice gathers many words at one start. A label
is given if enough of them agree and the template's key phrase stands in the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.words import KEY, count_words, listed, plain_words, text_key, word_filter
from panelprep.session import cut_lineage

#: Licence names and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings of common licence notices: label, words, and the phrase without which it is something else.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
     "apache license version 2 0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
     "gnu general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
)

INDEXED = 5   # rarest words of a template that are looked up
AGREE = 0.8   # share of them that must agree on one start
REACH = 24    # words kept on either side of a rare word, where the key phrase must stand


def template_index(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Positions of each template's ``INDEXED`` rarest words: ``label``, ``phrase``,
    ``word``, ``at``, and how many words the template has in the index."""
    words = templates.select("label", "phrase", F.posexplode(plain_words("text")).alias("at", "word"))
    counts = count_words(docs, words.select("word").distinct())
    rarest = words.join(counts, "word").groupBy("label", "phrase", "word").agg(F.min("n").alias("n"), F.min("at").alias("at"))
    return (rarest.groupBy("label", "phrase").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "word", "at"))), 1, INDEXED).alias("_w"))
            .select("label", "phrase", F.size("_w").alias("indexed"), F.explode("_w").alias("_w")).select("label", "phrase", "indexed", "_w.word", "_w.at"))


def scan_licenses(docs: DataFrame, templates: DataFrame, names: dict[str, str] = NAMES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_words``; ``places``, the
    starts and labels of licence names; ``template_labels`` and ``agreement``, the
    best share of template words found in place. ``templates`` has ``label``,
    ``text`` and ``phrase``. Null and empty texts have no words and no labels."""
    index = cut_lineage(template_index(docs, templates))
    slots = word_filter(index)
    docs = docs.select("doc_id", *text_key(), plain_words("text").alias("_words"))
    phrases = [name.split() for name in names]
    ends = [phrase[-1] for phrase in phrases]
    numbered = F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    docs = docs.withColumn("_rare", F.filter(numbered, lambda p: p.word.isin(*ends) | listed(slots, p.word)))

    def named(p):
        """Start and label if a licence name ends at this word."""
        found = F.lit(None)
        for words, label in zip(phrases, names.values()):
            before = len(words) - 1
            fits = p.word == words[-1]
            for k, word in enumerate(words[:-1]):
                fits &= F.coalesce(F.get("_words", p["at"] - (before - k)) == word, F.lit(False))
            found = F.when(fits, F.struct((p["at"] - before).alias("at"), F.lit(label).alias("label"))).otherwise(found)
        return found

    around = lambda p: F.slice("_words", F.greatest(p["at"] - REACH, F.lit(0)) + 1, F.lit(2 * REACH + 1))
    scanned = cut_lineage(docs.select(
        "doc_id", *KEY, F.size("_words").cast("long").alias("n_words"),
        F.filter(F.transform("_rare", named), lambda p: p.isNotNull()).alias("places"),
        F.transform(F.filter("_rare", lambda p: listed(slots, p.word)),
                    lambda p: F.struct(p.word.alias("word"), p["at"].alias("at"), around(p).alias("around"))).alias("_rare")))
    met = (scanned.select(*KEY, F.explode("_rare").alias("_p")).select(*KEY, "_p.word", F.col("_p.at").alias("_at"), "_p.around")
           .join(index, "word"))
    stands = F.concat(F.lit(" "), F.array_join("around", " "), F.lit(" ")).contains(F.concat(F.lit(" "), F.col("phrase"), F.lit(" ")))
    aligned = (met.groupBy(*KEY, "label", "phrase", "indexed", (F.col("_at") - F.col("at")).alias("_start"))
               .agg(F.count_distinct("word").alias("_n"), F.max(stands).alias("_stands"))
               .withColumn("_share", F.col("_n") / F.col("indexed"))
               .where(F.col("_stands") & (F.col("_share") >= AGREE)))
    found = aligned.groupBy(*KEY).agg(F.sort_array(F.collect_set("label")).alias("template_labels"), F.max("_share").alias("agreement"))
    return scanned.drop("_rare").join(found, KEY, "left").withColumns({
        "template_labels": F.coalesce("template_labels", F.array().cast("array<string>")), "agreement": F.coalesce("agreement", F.lit(0.0))})


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scan_licenses(docs, spark.createDataFrame(TEMPLATES, "label string, text string, phrase string"))
    starts, base = F.transform("places", lambda p: p["at"]), F.array_sort(F.array_distinct(F.transform("places", lambda p: p.label)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "template_labels")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("agreement")).alias("score"))
