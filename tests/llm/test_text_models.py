import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from viewstream.llm import katz, language, license_scan, packing, piece_codec, toxicity
from viewstream.llm.texts import id_remainder, sample_rows

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = ["", None, " ", "a", "line\n\nbreaks \n ", "tabs\t and  spaces", "héllo 日本語 😀", "<|endoftext|> it's", "x <|endoftext|><|endoftext|>  y<|endof", "text|>", "▁ sign \x00", "long " * 3000, "x" * 5000, "a", "a"]


def test_packed_pieces_restore_every_document(make_docs):
    random.seed(1)
    texts = ODD + [" ".join(random.choices(["alpha", "beta", "gamma.", "delta"], k=random.randint(1, 900))) for _ in range(120)]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(make_docs(texts, extra=True), BYTE_BPE).collect():
        documents[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == r.length
    for i, t in enumerate(texts):
        assert [x for _, ids in sorted(documents[i]) for x in ids] == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
        padding += 1024 - end
    assert padding < 1024
    assert packing.pack(make_docs([]), BYTE_BPE).count() == 0


def test_piece_ids_match_the_library_and_decode_exactly(make_docs):
    docs = make_docs(ODD, extra=True)
    encoded = piece_codec.encode_documents(docs, PIECES)
    library = SentencePieceProcessor(model_file=PIECES)
    for r in encoded.collect():
        if "▁" not in (ODD[r.doc_id] or ""):
            assert r.ids == library.encode(ODD[r.doc_id] or "")
    assert {r.doc_id: r.text for r in piece_codec.decode_documents(encoded, PIECES).collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_best_path_has_the_largest_score():
    model = piece_codec.PieceModel(PIECES, merges=False)
    for word in ("▁the", "▁other", "hello", "ababab"):
        scores = {model.pieces[i]: s for i, s in zip(model.ids, model.scores)}
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[a] + scores[word[a:end]] for a in range(end) if word[a:end] in scores))
        assert sum(scores[model.pieces[i]] for i in model.best_path([word])[0]) == pytest.approx(best[-1])


def test_language_model_counts_exactly(make_docs):
    random.seed(2)
    texts = ["", None, "unheard words"] + [" ".join(random.choices("a b c d e f g h".split(), weights=range(1, 9), k=random.randint(0, 12))) for _ in range(60)]
    docs = make_docs(texts, extra=True)
    scores = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") > 2).collect()}
    words = [re.findall(r"\S+", t or "") + [None] for t in texts]
    counts = Counter(w for own in words[3:] for w in own)
    total = counts.total()
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (scores[i].n_tokens, scores[i].n_known, scores[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert scores[i].base_score == pytest.approx(base)
    assert katz.score_texts(make_docs([]), F.lit(True)).count() == 0
    assert {r.score for r in katz.score_texts(docs, F.lit(False)).collect()} == {0.0}


def plain_back_off(texts, order):
    """A direct back-off model: a function of (words before, word), and its vocabulary."""
    counts = [Counter() for _ in range(order + 1)]
    for words in texts:
        for i in range(len(words)):
            for n in range(1, order + 1):
                counts[n][tuple(words[i - n + 1 : i + 1]) if i >= n - 1 else ("<s>", *words[: i + 1])] += 1
    left = [None] + [katz.discounts([sum(c == r for c in counts[n].values()) for r in range(1, 7)]) for n in range(1, order + 1)]
    discounted = lambda n, c: left[n][c] if c <= 5 else c
    total = counts[1].total() + 1
    unknown = 1 - sum(discounted(1, c) for c in counts[1].values()) / total

    @lru_cache(None)
    def weight(n, context):
        after = {g[-1]: c for g, c in counts[n].items() if g[:-1] == context}
        size = sum(after.values()) + 1
        return size, (1 - sum(discounted(n, c) for c in after.values()) / size) / (1 - sum(p(context, w, n - 1) for w in after))

    @lru_cache(None)
    def p(before, word, n=order):
        if n == 1:
            return discounted(1, counts[1][(word,)]) / total if counts[1][(word,)] else unknown
        context = before[-(n - 1):] if len(before) >= n - 1 and "<s>" not in before[-(n - 1):] else ("<s>", *(w for w in before if w != "<s>"))
        size, rest = weight(n, context)
        c = counts[n][(*context, word)]
        return discounted(n, c) / size if c else rest * p(before, word, n - 1)

    return p, [w for w, in counts[1]]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores_equal_a_direct_model(make_docs, monkeypatch, order):
    random.seed(5)
    monkeypatch.setattr(katz, "KEYS_PER_RANGE", 50)
    texts = ["", None, "unheard words", "a b unheard a b"] + [" ".join(random.choices("a b c d e f g h i j".split(), weights=range(1, 11), k=random.randint(0, 12))) for _ in range(60)]
    words = [[*re.findall(r"\S+", t or ""), "</s>"] for t in texts]
    p, vocabulary = plain_back_off(words[4:], order)
    for before in [(), ("a",), ("a", "b"), ("unheard", "a"), ("j", "i")]:
        assert sum(p(before, w) for w in [*vocabulary, "unheard"]) == pytest.approx(1.0)
    scores = {r.doc_id: r.score for r in katz.score_texts(make_docs(texts).repartition(5), F.col("doc_id") > 3, order).collect()}
    for i, own in enumerate(words):
        assert scores[i] == pytest.approx(sum(math.log10(p(tuple(own[:k]), w)) for k, w in enumerate(own)))


def test_languages_on_held_out_documents(spark, make_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = id_remainder("doc_id", 3) == 1
    found = language.identify(docs.where(held_out), docs.where(~held_out)).join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = language.identify(make_docs(ODD + ["123 !?"], extra=True), docs).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, len(ODD)} and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in language.identify(make_docs(["text"]), docs.limit(0)).collect()} == {"und"}


def test_toxicity_on_made_up_insults(make_docs, spark):
    random.seed(4)
    plain = [f"word{i}" for i in range(200)]
    texts = [" ".join(random.choices(plain, k=30) + (["nastyword"] if i % 4 == 0 else [])) for i in range(400)]  # made up for this test
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(scored[i].predicted == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, r in scored.items() if not r.predicted}
    assert len(toxicity.score_toxicity(make_docs(ODD, extra=True), model).collect()) == len(ODD)
    untrained = toxicity.learn_toxicity(docs, labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(make_docs(ODD), untrained).collect()} == {0}


def test_toxicity_learns_from_every_labelled_document(make_docs, spark):
    # Words made up for this test. Only 30 documents, the last by hashed id, hold the second insult.
    random.seed(6)
    last = {r.id for r in spark.range(2600).orderBy(F.xxhash64("id").desc()).limit(30).collect()}
    insult = lambda i: ["otherinsult" if i in last else "nastyword"] if i < 2600 else []
    texts = [" ".join(random.choices([f"word{k}" for k in range(50)], k=6) + insult(i)) for i in range(5200)]
    labels = spark.range(5200).select(F.col("id").alias("doc_id"), (F.col("id") < 2600).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(make_docs(texts), labels)
    new = make_docs(["word1 word2 otherinsult word3", "word4 nastyword word5", "word6 word7 word8"])
    assert [r.predicted for r in toxicity.score_toxicity(new, model).orderBy("doc_id").collect()] == [1, 1, 0]


def test_toxic_words_are_added_up_before_they_are_written(make_docs, spark):
    texts = make_docs(["one made-up insult"] * 80).selectExpr("text", "'en' as lang", "doc_id % 2 as toxic").repartition(40)
    words = toxicity._vocabulary(texts, 80, 0.5, tasks=2)
    assert {r.word: len(r.uses) for r in words.collect()} and "Coalesce 2" in words._jdf.queryExecution().executedPlan().toString()


def test_licence_notices_are_named(make_docs):
    texts = ODD + ["some words\nReleased under the MIT License.\nmore", "Licensed under the Apache License, Version 2.0", "He has a license to drive under the bridge."]
    n = len(ODD)
    found = {(r.doc_id, r.paragraph, r.family) for r in license_scan.find_licenses(make_docs(texts, extra=True)).collect()}
    assert found == {(n, 1, "mit"), (n + 1, 0, "apache")}


def test_word_pairs_of_a_long_line_are_whole(spark):
    words = [f"w{i}" for i in range(9000)]
    found = spark.createDataFrame([(words,)], "words array<string>").select(license_scan.ngrams(F.col("words"))).first()[0]
    assert found == words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_the_split_of_documents_is_a_checksum(spark):
    got = spark.range(50).select(id_remainder("id", 7).alias("r")).collect()
    assert [r.r for r in got] == [zlib.crc32(str(i).encode()) % 7 for i in range(50)]


def test_samples_hold_the_smallest_hashes_of_each_value(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, 'rare', if(id % 7 = 0, null, 'common')) as kind")
    ranked = defaultdict(list)
    for r in rows.where("kind is not null").orderBy(F.xxhash64("doc_id")).collect():
        ranked[r.kind].append(r.doc_id)
    found = {r.doc_id for r in sample_rows(rows, 300, "kind").collect()}
    assert found == {*ranked["rare"], *ranked["common"][:300]} and len(found) == 400
