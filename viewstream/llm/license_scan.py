"""Licence notices found by a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of each
paragraph. It is trained on cut-up licence notices against ordinary paragraphs
of the corpus; how sure it must be is set on paragraphs it has not seen. A
prediction counts only if the paragraph also shares enough words with a notice
of that family.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import documents, id_and_text, materialize, sample_rows

# Common notices by licence family, in lower case without punctuation.
NOTICES = {
    "apache": ["licensed under the apache license version 2 0", "you may not use this file except in compliance with the license", "spdx license identifier apache 2 0"],
    "bsd": ["released under the bsd license", "redistribution and use in source and binary forms with or without modification are permitted", "spdx license identifier bsd 3 clause"],
    "cc": ["licensed under cc by 4 0", "licensed under cc by nc 4 0", "licensed under cc by sa 4 0", "this work is licensed under a creative commons attribution license"],
    "gpl": ["this work is licensed under the gnu general public license version 3", "you can redistribute it and or modify it under the terms of the gnu general public license", "spdx license identifier gpl 3 0 or later"],
    "mit": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software", "spdx license identifier mit"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0", "spdx license identifier mpl 2 0"],
    "reserved": ["all rights reserved"],
}
FAMILIES = ["unknown", *NOTICES]
FEATURES = 1 << 13
ORDINARY_DOCUMENTS = 400
LEAST_SHARED = 0.6


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def ngrams(tokens: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, F.lit(2), F.size(tokens)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, F.when(F.size(tokens) > 1, pairs).otherwise(F.array().cast("array<string>")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0) and its words, for every line with words."""
    lines = id_and_text(docs).select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", words(F.col("line")).alias("words")).where(F.size("words") > 0)


def training_rows(docs: DataFrame) -> DataFrame:
    """words and label: notices with up to two words missing at either end, and ordinary paragraphs."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(FAMILIES.index(k), n.split()) for k, own in NOTICES.items() for n in own], "label int, words array<string>")
    cuts = [(a, b) for a in range(3) for b in range(3)]
    cut = lambda a, b: F.slice("words", a + 1, F.greatest(F.size("words") - a - b, F.lit(3)))
    notices = notices.select(F.explode(F.array(*(cut(a, b) for a, b in cuts))).alias("words"), F.col("label").cast("double").alias("label"))
    known = F.array(*(F.lit(n) for own in NOTICES.values() for n in own))
    sample = sample_rows(docs.where("doc_id is not null").select("doc_id", "text", F.lit(0).alias("all")), ORDINARY_DOCUMENTS, "all")
    ordinary = paragraphs(sample).where(~F.exists(known, lambda n: F.contains(F.array_join("words", " "), n)))
    return notices.unionByName(ordinary.select("words", F.lit(0.0).alias("label")))


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and how probable a family must be so that no unseen ordinary paragraph reaches it."""
    # A bounded sample, kept in a few files, so that each pass of the training is short.
    rows = materialize(training_rows(docs).coalesce(2), "notices").withColumn("ngrams", ngrams(F.col("words")))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features")
    kept_apart = (F.col("label") == 0) & (F.pmod(F.xxhash64("words"), F.lit(4)) == 0)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 0, len(NOTICES) * 9.0 / max(counts.get(0.0, 1), 1)).otherwise(1.0)
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25, weightCol="weight")
    features = hashing.transform(rows.withColumn("weight", weight))
    model = PipelineModel([hashing, regression.fit(features.where(~kept_apart))])
    surest = model.transform(rows.where(kept_apart)).agg(F.max(1 - vector_to_array("probability")[0])).first()[0]
    return model, min(max(0.5, (surest or 0.0) * 1.05), 0.95)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, paragraph, family, probability and the share of a notice's words found.

    Families the classifier is unsure about, or whose notices look different,
    are not reported. Null and empty texts have no notices; rows without a
    doc_id are left out; a repeated row is reported again.
    """
    model, least = train(docs)
    best = F.expr("array_position(scores, array_max(scores))").cast("int")
    scored = (
        model.transform(paragraphs(docs).withColumn("ngrams", ngrams(F.col("words"))))
        .select("doc_id", "paragraph", "words", vector_to_array("probability").alias("scores"))
        .select("doc_id", "paragraph", "words", F.element_at(F.array(*map(F.lit, FAMILIES)), best).alias("family"), F.array_max("scores").alias("probability"))
        .where((F.col("family") != "unknown") & (F.col("probability") >= least))
    )
    templates = F.create_map(*(x for k, own in NOTICES.items() for x in (F.lit(k), F.array(*(F.array(*map(F.lit, n.split())) for n in own)))))
    shares = F.transform(templates[F.col("family")], lambda n: F.size(F.array_intersect(n, F.col("words"))) / F.size(F.array_distinct(n)))
    return scored.withColumn("shared", F.array_max(shares)).where(F.col("shared") >= LEAST_SHARED).drop("words")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    return find_licenses(documents(spark, root))
