"""Language identification with string kernels.

A passage is the set of byte n-grams it contains, for several lengths at once
(a blended-spectrum presence kernel). Its normalised overlaps with a few
landmark passages (Nystrom features) feed one ridge regression per language.
All of it is batched matrix products. Texts are scored whole, as the
length-weighted mean over their passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import LOWER_BYTES, documents, id_and_text, id_remainder, sample_rows, slices, text_buffer

PASSAGE = 2000
GRAM_SIZES = (256, 2048, 4096)
LANDMARKS = 64
SAMPLE_PER_LANGUAGE = 400
RIDGE = 1e-2
UNKNOWN = "und"
# Everything in ASCII that is not a letter counts as a space.
LETTERS_ONLY = np.where((LOWER_BYTES >= 97) & (LOWER_BYTES <= 122) | (LOWER_BYTES >= 128), LOWER_BYTES, 32).astype(np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def passage_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Presence of hashed 1- to 3-grams per passage, scaled to unit length; each passage's text and length."""
    sizes = np.diff(offsets)
    parts = -(-sizes // PASSAGE)
    text = np.repeat(np.arange(len(sizes)), parts)
    if not len(text):
        return np.zeros((0, sum(GRAM_SIZES)), np.float32), text, text
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    # Passages of one text are equally long, so that none is a short remnant.
    edges = lambda k: offsets[text] + sizes[text] * k // parts[text]
    starts, lengths = edges(nth), edges(nth + 1) - edges(nth)
    row = np.repeat(np.arange(len(text), dtype=np.int64), lengths) * sum(GRAM_SIZES)
    present = np.zeros((len(text), sum(GRAM_SIZES)), dtype=np.float32)
    code, shift = data.astype(np.uint32), 0
    for n, size in enumerate(GRAM_SIZES):
        whole = len(data) - n
        if n:
            code = code[:whole] * np.uint32(257) + data[n:]
        slot = code if n == 0 else (code * np.uint32(2654435761)) >> np.uint32(32 - int(np.log2(size)))
        same = row[:whole] == row[n:]
        present.ravel()[row[:whole][same] + slot[same] + shift] = 1.0
        shift += size
    return present / np.sqrt(present.sum(axis=1, keepdims=True)), text, lengths


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fits the landmarks and one ridge regression per language on labelled texts."""
    names = sorted(set(languages))
    grams, text, _ = passage_grams(*text_buffer(pa.array(texts, pa.large_string()), LETTERS_ONLY))
    if not names or not len(grams):
        return LanguageModel(names, np.zeros((0, sum(GRAM_SIZES)), np.float32), np.zeros((1, len(names))))
    answer = np.array([names.index(x) for x in languages])[text]
    picks = np.random.default_rng(7)
    share = max(LANDMARKS // len(names), 1)
    chosen = [picks.permutation(np.flatnonzero(answer == k))[:share] for k in range(len(names))]
    landmarks = grams[np.concatenate(chosen)]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.column_stack([grams @ landmarks.T @ root, np.ones(len(grams))])
    target = 2.0 * (answer[:, None] == np.arange(len(names))) - 1
    # Every language weighs the same, however many passages it has.
    weigh = (1.0 / np.bincount(answer, minlength=len(names)))[answer, None]
    solved = np.linalg.solve(features.T @ (features * weigh) + RIDGE / len(names) * np.eye(features.shape[1]) / 10, features.T @ (target * weigh))
    return LanguageModel(names, landmarks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def _predict(batches, model: LanguageModel):
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in slices(batches):
        grams, text, lengths = passage_grams(*text_buffer(batch.column("text"), LETTERS_ONLY))
        scores = np.zeros((len(batch), len(names)))
        if model.languages and len(grams):
            each = np.clip(grams @ model.landmarks.T @ model.weights[:-1] + model.weights[-1], -1, 1)
            for k in range(len(model.languages)):
                scores[:, k] = np.bincount(text, (each[:, k] + 1) / 2 * lengths, len(batch)) / np.maximum(np.bincount(text, lengths, len(batch)), 1)
        best = scores[:, :-1].argmax(axis=1) if model.languages else np.zeros(len(batch), np.int64)
        worded = pc.match_substring_regex(batch.column("text"), r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.languages)
        best = np.where(worded, best, len(names) - 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(scores[np.arange(len(best)), best])], ["doc_id", "lang_pred", "score"]
        )


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document, learned from ``labelled`` (doc_id, text, lang).

    At most ``SAMPLE_PER_LANGUAGE`` texts of each language are learned from.
    The prediction is ``und`` for texts without a letter, null texts, and when
    there is nothing to learn from. Rows without a doc_id are left out.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sample = sample_rows(known, SAMPLE_PER_LANGUAGE, "lang").orderBy("doc_id").toPandas()
    model = train(sample["text"].tolist(), sample["lang"].tolist())
    return id_and_text(docs).mapInArrow(partial(_predict, model=model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them and held out on the rest."""
    docs = documents(spark, root)
    held_out = id_remainder("doc_id", 3) == 1
    return identify(docs, docs.where(~held_out)).withColumn("held_out", held_out)
