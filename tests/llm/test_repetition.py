"""Periodic runs, repeated lines and the manifest against plain Python versions."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewstream.llm.line_dedup import LineRuns, drop_repeated_lines
from viewstream.llm.manifest import all_siblings, manifest, root_from, row_digest
from viewstream.llm.periodic_runs import find_runs, periodic_runs
from viewstream.llm.recompression import Grammar

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_runs(words, min_words=12):
    """Start, length and smallest period of every run, found by trying all periods."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            if words[i] == words[i + p]:
                start = i
                while i + p < len(words) and words[i] == words[i + p]:
                    i += 1
                if i - start + p >= max(min_words, 2 * p):
                    found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((start, length, p) for (start, length), p in found.items())


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 50])) for _ in range(rng.choice([0, 3, 12, 30, 80, 150]))]
    if words and rng.random() < 0.5:
        p, a = rng.randint(1, 20), rng.randrange(len(words))
        words = words[:a] + (words[a : a + p] * 12)[: rng.randint(0, 70)] + words[a:]
    return words


@pytest.mark.parametrize("min_words", [2, 12])
def test_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    for _ in range(150):
        texts = [random_words(rng) for _ in range(rng.randint(1, 5))]
        first = np.append(0, np.cumsum([len(t) for t in texts]))
        got = list(zip(*(x.tolist() for x in find_runs(np.array(sum(texts, []), dtype=np.int64), first, min_words))))
        assert got == [(s + int(f), n, p) for f, t in zip(first, texts) for s, n, p in brute_runs(t, min_words)]


def test_common_extensions_match_brute_force():
    rng = np.random.default_rng(4)
    symbols = np.append(np.tile(rng.integers(0, 3, 40), 6), 3)
    a, b = np.triu_indices(len(symbols), 1)
    want = [next(k for k in range(len(symbols)) if symbols[i + k] != symbols[j + k]) for i, j in zip(a, b)]
    assert Grammar(symbols).common(a, b).tolist() == want


def test_texts_are_collapsed_to_first_periods(make_docs):
    long = "word " * 30_000
    texts = [None, "", " \t ", "a b c", "to be or not " * 5 + "end", "x " * 11, "X x " * 6, "tab\tline\nfeed\x0b " * 4, "é ü " * 12, long, "a b " * 6 + "a c " * 6]
    rows = {r.doc_id: r for r in periodic_runs(make_docs(texts, extra=True)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if text == long else brute_runs(words)
        again = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert rows[i].n_words == len(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    twice = periodic_runs(make_docs([(5, "a " * 20), (5, "a " * 20)])).collect()
    assert [r.collapsed for r in twice] == ["a", "a"]
    assert periodic_runs(make_docs([])).count() == 0


def brute_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER_TO_LOWER)
    holders = {}
    for n, (doc_id, text) in enumerate(rows):
        for line in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(line, []).append(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result)


def test_repeated_lines_match_brute_force(make_docs):
    rng = random.Random(7)
    pool = [f"a line that some of the documents repeat {i}" for i in range(25)] + ["ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ", "äöü äöü äöü äöü äöü", "x" * 19, "x" * 20, "", "short", " " * 30]
    dress = lambda line: rng.choice(["", " ", "\t\r"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "\x0b "])
    rows = [(i * 10, "\n".join(dress(rng.choice(pool)) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    rows += [(-7, None), (-6, ""), (-5, "\n\n"), (3, "a line given by one row twice, no more"), (3, "a line given by one row twice, no more"), (10**15, pool[0] + "\n" + "one long line " * 20_000)]
    got = drop_repeated_lines(make_docs(rows, extra=True)).collect()
    assert sorted(map(tuple, got)) == brute_lines(rows)
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_runs_of_lines_are_merged_by_levels(spark):
    runs = LineRuns(spark)
    for batch in range(9):  # line 0 is in every batch, line -batch in one
        runs.add(spark.createDataFrame([(0, 0, batch), (-batch - 1, 0, 100 - batch)], "hash long, check long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert [tuple(r) for r in runs.repeated().collect()] == [(0, 0, 8)]
    runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def brute_manifest(rows):
    """Proofs of rows (doc_id, source, lang, n_chars, text), by following every level of each tree."""
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"

    def climb(nodes):
        paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            above, held = [], []
            for b in range(0, len(nodes), 8):
                run = nodes[b : b + 8]
                for k in range(len(run)):
                    for i in members[b + k]:
                        paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
                above.append(sha("".join(run)))
                held.append(sum(members[b : b + 8], []))
            nodes, members = above, held
        return nodes[0], paths

    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[2], []).append((r[0], sha("".join(map(value, r)))))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = [climb([leaf for _, leaf in trees[name]]) for name in names]
    root, upper = climb([subroot for subroot, _ in grown])
    return {(i, leaf, subroot, root, tuple(path + rest)) for name, (subroot, paths), rest in zip(names, grown, upper) for (i, leaf), path in zip(trees[name], paths)}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "": 2, "é": 70, "fr": 513}, {f"l{i}": 1 for i in range(11)}])
def test_proofs_match_brute_force(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        rows += [(len(rows) * 3 + i, "web" if i % 2 else None, lang, i if i % 3 else None, [None, "", "Text é", "x" * 5000][i % 4]) for i in range(n)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr("*", "'x' as tree", "1 as place", "2 as slot0")
    proven = manifest(docs, keep=("tree",))
    got = {(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in proven.collect()}
    assert got == brute_manifest(rows)
    folded = proven.select("root", root_from(F.col("leaf"), F.col("proof")).alias("own"), root_from(row_digest(F.lit("changed")), F.col("proof")).alias("other"))
    assert folded.where("own = root and other <> root").count() == len(rows)
    assert proven.where(F.length(all_siblings(F.col("proof"))) % 64 != 0).count() == 0


def test_manifest_of_repeated_and_missing_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(1, "web", "en", 1, "a")] * 3 + [(None, None, None, None, None)]
    proven = manifest(spark.createDataFrame(rows, schema)).collect()
    assert len(proven) == 4 and len({r.root for r in proven}) == 1 and len({r.leaf for r in proven}) == 2
    assert manifest(spark.createDataFrame([], schema)).count() == 0
