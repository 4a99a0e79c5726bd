import hashlib
import random

from viewstream.llm.exact_dedup import combine, exact_duplicates, fingerprints, MODULI
from viewstream.llm.graph import components
from viewstream.llm.jaccard_join import near_duplicates
from viewstream.llm.texts import text_buffer

import pyarrow as pa

ODD = ["Same Text", "same text", "SAME TEXT", "É same", "é same", "", None, " ", "x" * 200_000, "x" * 200_000, "x" * 199_999 + "y"]


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected_groups(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(ascii_lower(t), []).append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_equal_texts_share_a_group(make_docs):
    assert set(map(tuple, exact_duplicates(make_docs(ODD, extra=True)).collect())) == expected_groups(ODD)


def test_colliding_fingerprints_do_not_merge_texts(make_docs):
    texts = [f"{a}{b}" for a in "abcdef" for b in "abcdef"] * 2
    assert set(map(tuple, exact_duplicates(make_docs(texts), moduli=(3,)).collect())) == expected_groups(texts)


def test_many_copies_are_one_group(make_docs):
    rows = exact_duplicates(make_docs(["copy"] * 300)).collect()
    assert {r.keep_id for r in rows} == {299} and {r.group_size for r in rows} == {300}


def test_no_documents(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    assert near_duplicates(make_docs([])).count() == 0


def test_chunk_hashes_combine():
    data, offsets = text_buffer(pa.array(["ab" * 9000, "ab" * 4000, "ab" * 5000]))
    whole, first, second = (fingerprints(data, offsets, MODULI[0])).tolist()
    assert combine([first, second], [8000, 10000], MODULI[0]) == whole


def brute_components(texts, words=4, percent=85):
    sets = []
    for t in texts:
        w = ascii_lower(t).split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    parent = list(range(len(texts)))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for i, a in enumerate(sets):
        for k in range(i):
            both = len(a & sets[k])
            if both and 100 * both >= percent * len(a | sets[k]):
                x, y = find(i), find(k)
                parent[max(x, y)] = min(x, y)
    return {(i, len(s), find(i)) for i, s in enumerate(sets)}


def test_near_copies_match_brute_force(make_docs):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = ["", None, "one", "one", "one two", "ONE TWO", "one two three", "a b c d", "a b c d", " "]
    passage = random.choices(vocabulary, k=60)
    for _ in range(6):
        base = random.choices(vocabulary, k=random.randint(5, 150))
        for edits in range(12):
            own = list(base)
            for _ in range(edits // 2):
                own[random.randrange(len(own))] = random.choice(vocabulary)
            texts.append(" ".join(own))
        texts.append(" ".join(passage + random.choices(vocabulary, k=40)))
    got = {tuple(r) for r in near_duplicates(make_docs(texts, extra=True)).collect()}
    assert got == brute_components(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
