"""Toxicity scores from a small convolutional text classifier.

Words are looked up by hash in a table of trained embeddings. Filters of several
widths slide over each text, the strongest response of each filter is kept, and
a logistic layer turns these into a score. Every labelled document takes part in
training, which is spread over tasks. The decision threshold is set for each
language, and which language a text is in is guessed from its own words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import documents, id_and_text, id_remainder, slices, text_buffer, word_hashes
from viewstream.tables import read_table

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
STEM_BYTES = 5
LEAST_DOCUMENTS = 3
COMMON_SHARE = 1e-3
STEPS = 1000
ROUNDS = 3
DOCUMENTS_PER_TASK = 10_000
PART_BYTES = 1 << 22
BATCH = 48
LEVELS = 100
# Columns of a row of trained parameters, then of their squared gradients.
PARAMETERS = [f"{kind}{k}" for kind in ("value", "square") for k in range(DIMENSIONS)]
NOT_WORD = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


@dataclass
class Classifier:
    keys: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    language_votes: np.ndarray
    thresholds: np.ndarray


class Texts:
    """Texts as rows of the embedding table: a word row and a stem row per word, 0 where unknown.

    Two unknown words follow each text, so that no filter sees two texts at once.
    """

    def __init__(self, column: pa.Array):
        hashes, first, stems = word_hashes(*text_buffer(column), NOT_WORD, STEM_BYTES)
        sizes = np.diff(first)
        self.starts = first[:-1] + 2 * np.arange(len(sizes))
        self.place = np.arange(len(hashes)) + 2 * np.repeat(np.arange(len(sizes)), sizes)
        self.length, self.hashes, self.stems = len(hashes) + 2 * len(sizes), hashes, stems
        self.row = np.repeat(np.arange(len(sizes)), sizes)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros((2, self.length), dtype=np.int32)
        for k, hashes in enumerate((self.hashes, self.stems)):
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            found[k, self.place] = np.where(keys[at] == hashes, at + 1, 0) if len(keys) else 0
        return found


def respond(x: np.ndarray, filters: list[np.ndarray], starts: np.ndarray, where: bool = False):
    """The strongest response of every filter in each text, and optionally the word it begins at."""
    peaks, places = [], []
    for bank in filters:
        response = x @ bank[0]
        for k in range(1, len(bank)):
            response[:-k] += x[k:] @ bank[k]
        peak = np.maximum.reduceat(response, starts)
        peaks.append(peak)
        if where:
            text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
            at, column = np.nonzero(response == peak[text])
            place = np.zeros(peak.shape, dtype=np.int64)
            place[text[at][::-1], column[::-1]] = at[::-1]
            places.append(place)
    return np.concatenate(peaks, axis=1), places


def _logits(model: Classifier, texts: Texts) -> np.ndarray:
    """The classifier's answer before calibration, and each text's votes for the languages."""
    rows = texts.rows(model.keys)
    peaks, _ = respond(model.embeddings[rows[0]] + model.embeddings[rows[1]], model.filters, texts.starts)
    votes = np.add.reduceat(model.language_votes[rows[0]], texts.starts)
    return np.maximum(peaks, 0) @ model.output[:-1] + model.output[-1], votes


def _tables(rows: np.ndarray, words: int) -> list[np.ndarray]:
    """Embeddings, output weights and filters as views of one table with a row per embedding."""
    sizes = [words + 1, *(w * FILTERS for w in WIDTHS)]
    embeddings, *banks, output = np.split(rows, np.cumsum(sizes))
    return [embeddings, output.reshape(-1)[: FILTERS * len(WIDTHS) + 1], *(b.reshape(-1, DIMENSIONS, FILTERS) for b in banks)]


def _start(lean: np.ndarray) -> np.ndarray:
    """The untrained table of parameters and, beside it, of their squared gradients."""
    random = np.random.default_rng(5)
    length = len(lean) + 1 + sum(WIDTHS) * FILTERS + FILTERS * len(WIDTHS) // DIMENSIONS + 1
    state = np.full((2, length, DIMENSIONS), 1e-3, np.float32)
    embeddings, output, *filters = _tables(state[0], len(lean))
    embeddings[:] = random.normal(0, 0.05, embeddings.shape)
    embeddings[1:, 0] = lean
    embeddings[0] = 0
    for bank in filters:
        bank[:] = random.normal(0, 0.1, bank.shape)
        bank[0, 0] += 1.0
    output[:] = 0.1
    output[-1] = -1.0
    return state


def _descend(state: np.ndarray, texts: Texts, toxic: np.ndarray, keys: np.ndarray, passes: int, random: np.random.Generator) -> None:
    """Improves the parameters in ``state`` by ``passes`` over the texts, a few texts at a time."""
    embeddings, output, *filters = _tables(state[0], len(keys))
    squares = _tables(state[1], len(keys))
    rows, ends = texts.rows(keys), np.append(texts.starts, texts.length)

    def step(parameter, square, gradient, at=slice(None), rate=0.05):
        square[at] += gradient**2
        parameter[at] -= rate * gradient / np.sqrt(square[at])

    parts = -(-len(toxic) // BATCH)
    for own in (part for _ in range(passes) for part in np.array_split(random.permutation(len(toxic)), parts)):
        sizes = ends[own + 1] - ends[own]
        starts = np.cumsum(sizes) - sizes
        batch = rows[:, np.arange(sizes.sum()) + np.repeat(ends[own] - starts, sizes)]
        x = embeddings[batch[0]] + embeddings[batch[1]]
        peaks, places = respond(x, filters, starts, where=True)
        active = np.maximum(peaks, 0)
        # The last part of few texts weighs less than a full one.
        error = (1 / (1 + np.exp(-(active @ output[:-1] + output[-1]))) - toxic[own]) / BATCH
        back = (error[:, None] * output[:-1]) * (peaks > 0)
        step(output, squares[1], np.append(error @ active + 1e-4 * output[:-1], error.sum()))
        moved = np.zeros_like(x)
        for b, (bank, place) in enumerate(zip(filters, places)):
            slope = back[:, b * FILTERS : (b + 1) * FILTERS]
            gradient = np.zeros_like(bank)
            for k in range(len(bank)):
                at = np.minimum(place + k, len(x) - 1)
                gradient[k] = np.einsum("nfd,nf->df", x[at], slope)
                np.add.at(moved, at, slope[:, :, None] * bank[k].T[None])
            step(bank, squares[2 + b], gradient)
        touched = np.flatnonzero(np.abs(moved).sum(axis=1))
        for half in batch:
            used, inverse = np.unique(half[touched], return_inverse=True)
            total = np.zeros((len(used), DIMENSIONS), np.float32)
            np.add.at(total, inverse, moved[touched])
            step(embeddings, squares[0], total[used > 0], used[used > 0], rate=0.01)


def _trained(batches, start: np.ndarray, keys: np.ndarray, passes: int):
    """The parameters that this task's documents changed, one row of the table each, with their squared gradients."""
    state, random = start.copy(), np.random.default_rng(5)
    for batch in slices(batches, PART_BYTES):
        _descend(state, Texts(batch.column("text")), batch.column("toxic").to_numpy(), keys, passes, random)
    changed = np.flatnonzero((state != start).any(axis=(0, 2)))
    values = state[:, changed].transpose(0, 2, 1).reshape(2 * DIMENSIONS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, values)], ["row", *PARAMETERS])


def _word_counts(batches):
    """For each word or stem and language: the documents that hold it, the toxic ones, and its uses as a word."""
    for batch in slices(batches, PART_BYTES):
        texts = Texts(batch.column("text"))
        ids, row = np.concatenate([texts.hashes, texts.stems]).view(np.int64), np.tile(texts.row, 2)
        uses = pa.table({"word": ids, "row": row, "uses": np.repeat([1, 0], len(texts.hashes))})
        held = uses.group_by(["word", "row"], use_threads=False).aggregate([("uses", "sum")])
        own = batch.select(["lang", "toxic"]).take(held["row"].combine_chunks())
        held = pa.table({"word": held["word"], "lang": own["lang"], "toxic": own["toxic"], "uses": held["uses_sum"]})
        counts = held.group_by(["word", "lang"], use_threads=False).aggregate([("toxic", "count"), ("toxic", "sum"), ("uses", "sum")])
        yield from counts.select(["word", "lang", "toxic_count", "toxic_sum", "uses_sum"]).rename_columns(["word", "lang", "docs", "hits", "uses"]).to_batches()


def _per_task(texts: DataFrame, work, schema: str, tasks: int) -> DataFrame:
    """What ``work`` yields for each partition of ``texts``, gathered in at most ``tasks`` tasks without a shuffle.

    A grouping that follows adds up the rows of a task before it writes them. So
    the disk it takes depends on ``tasks``, not on how finely the texts are dealt out.
    """
    return texts.mapInArrow(work, schema).coalesce(tasks)


def _vocabulary(texts: DataFrame, total: int, rate: float, tasks: int) -> DataFrame:
    """Words and stems worth an embedding: how far each leans towards toxic documents, and its uses by language.

    Those are all that lean that way, however rare, and the common ones, which tell languages apart.
    """
    counts = _per_task(texts, _word_counts, "word long, lang string, docs long, hits long, uses long", tasks)
    by_language = counts.groupBy("word", "lang").agg(*[F.sum(c).alias(c) for c in ("docs", "hits", "uses")])
    words = by_language.groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("hits").alias("hits"), F.collect_list(F.struct("lang", "uses")).alias("uses"))
    # The share of toxic documents beyond the usual one and beyond chance, whatever the size of the collection.
    chance = 2 * F.sqrt(F.col("docs") * (rate * (1 - rate)) + 1)
    excess = (F.col("hits") - F.col("docs") * rate - chance) / (F.col("docs") * (1 - rate))
    leaning = words.withColumn("lean", F.greatest(excess, F.lit(0.0)))
    common = F.col("docs") >= total * COMMON_SHARE
    return leaning.where((F.col("docs") >= LEAST_DOCUMENTS) & (common | (F.col("lean") > 0))).select("word", "lean", "uses")


def _language_votes(uses: list, names: list[str]) -> np.ndarray:
    """How much each word speaks for each language, from its uses there."""
    votes = np.zeros((len(uses) + 1, len(names)))
    at = {name: k for k, name in enumerate(names)}
    for row, own in enumerate(uses, 1):
        for use in own:
            votes[row, at[use["lang"]]] = use["uses"]
    votes = np.log((votes + 0.1) / (votes + 0.1).sum(axis=0))
    votes -= votes.mean(axis=1, keepdims=True)
    votes[0] = 0
    return votes


def _levels(batches, model: Classifier):
    """Each document's language, label and logit in steps of ``1 / LEVELS``."""
    for batch in slices(batches, 1 << 21):
        level = np.round(_logits(model, Texts(batch.column("text")))[0] * LEVELS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(level)], ["lang", "toxic", "level"])


def _threshold(levels: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the cut with the fewest errors, given the clean and toxic documents at each level."""
    if not clean.sum() or not toxic.sum():
        return 0.0
    order = np.argsort(levels)
    ranked = np.concatenate([[levels[order[0]] - LEVELS], levels[order], [levels[order[-1]] + LEVELS]])
    missed = np.append(0, np.cumsum(toxic[order]))
    false = np.append(np.cumsum(clean[order][::-1])[::-1], 0)
    best = np.flatnonzero(missed + false == (missed + false).min())
    widest = best[np.argmax(ranked[best + 1] - ranked[best])]
    return float((ranked[widest] + ranked[widest + 1]) / 2) / LEVELS


def _constant(toxic: bool) -> Classifier:
    """A classifier that gives every text the same label."""
    filters = [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS]
    output = np.append(np.zeros(FILTERS * len(WIDTHS)), 2.0 if toxic else -2.0)
    return Classifier(np.zeros(0, np.uint64), np.zeros((1, DIMENSIONS), np.float32), filters, output, np.zeros((1, 1)), np.zeros(1))


def toxicity(column: pa.Array, model: Classifier) -> np.ndarray:
    """A score from 0 to 1 for each text."""
    logits, votes = _logits(model, Texts(column))
    return 1 / (1 + np.exp(np.clip(model.thresholds[votes.argmax(axis=1)] - logits, -500, 500)))


def _score(batches, model: Classifier):
    for batch in slices(batches, 1 << 21):
        score = toxicity(batch.column("text"), model)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score.astype(float))], ["doc_id", "score"])


def _clean(batches, model: Classifier):
    for batch in slices(batches, 1 << 21):
        yield batch.filter(pa.array(toxicity(batch.column("text"), model) < 0.5))


def _likely_among(docs: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """All rows of ``docs`` whose doc_id is among the ``count`` ids of ``known``, and about an eighth of the others.

    Ids are marked by hash in groups of 64 bits, eight bits for an id. The marks are
    small enough to send to every task, so that few other texts move in a join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(8 * count + 1))
    bits = known.select(place.alias("place")).selectExpr("place div 64 as marked", "shiftleft(1L, cast(place % 64 as int)) as bit")
    marks = bits.groupBy("marked").agg(F.bit_or("bit").alias("marks"))
    placed = docs.withColumn("place", place)
    near = placed.join(F.broadcast(marks), F.expr("place div 64") == F.col("marked"))
    return near.where(F.expr("getbit(marks, cast(place % 64 as int)) = 1")).select(*docs.columns)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Trains on all documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    Tasks train side by side, each on its share of the documents, and their
    parameters are averaged after every round. Only counts of words and averaged
    parameters reach the driver, whose size is that of the classifier.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang")])
    count = known.count()
    tasks = 1 + count // DOCUMENTS_PER_TASK
    near = _likely_among(texts, known, count).repartition(tasks, "doc_id")
    # In order of their ids, so that the same documents always give the same classifier.
    texts = near.join(known.repartition(tasks, "doc_id"), "doc_id").sortWithinPartitions("doc_id").persist(StorageLevel.DISK_ONLY)
    try:
        # Rounded up, so that every core has the same number of tasks.
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return _train(texts, -(-tasks // cores) * cores)
    finally:
        texts.unpersist()


def _train(texts: DataFrame, tasks: int) -> Classifier:
    sizes = texts.groupBy("lang").agg(F.count("toxic").alias("docs"), F.sum("toxic").alias("hits")).toPandas()
    total, hits = int(sizes["docs"].sum()), int(sizes["hits"].sum())
    if hits in (0, total):
        return _constant(hits > 0)
    words = _vocabulary(texts, total, hits / total, tasks).toPandas()
    keys = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, words = keys[order], words.iloc[order]
    state = _start(words["lean"].to_numpy())
    passes = max(1, round(STEPS * BATCH / ROUNDS / total))
    schema = ", ".join(["row long", *(f"{p} float" for p in PARAMETERS)])
    for _ in range(ROUNDS):
        trained = _per_task(texts, partial(_trained, start=state, keys=keys, passes=passes), schema, tasks)
        mean = trained.groupBy("row").agg(*[F.avg(p).alias(p) for p in PARAMETERS]).toPandas()
        state[:, mean["row"]] = mean[PARAMETERS].to_numpy().reshape(-1, 2, DIMENSIONS).transpose(1, 0, 2)
    embeddings, output, *filters = _tables(state[0], len(keys))
    names = sorted(sizes["lang"])
    model = Classifier(keys, embeddings, filters, output, _language_votes(words["uses"], names), np.zeros(len(names)))
    levels = texts.mapInArrow(partial(_levels, model=model), "lang string, toxic long, level long")
    counts = levels.groupBy("lang", "level").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    for k, name in enumerate(names):
        own = counts[counts["lang"] == name]
        model.thresholds[k] = _threshold(*(own[c].to_numpy() for c in ("level", "clean", "toxic")))
    return model


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for every document.

    Null text counts as empty. A model that knew only one label gives that one
    to every text. Rows without a doc_id are left out.
    """
    scored = id_and_text(docs).mapInArrow(partial(_score, model=model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not toxic."""
    return docs.mapInArrow(partial(_clean, model=model), docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    docs, held_out = documents(spark, root), id_remainder("doc_id", 5) == 0
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).withColumn("held_out", held_out)
