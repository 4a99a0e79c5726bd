import hashlib
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from viewstream.llm.secret_scan import redact, scan_secrets
from viewstream.llm.text_sketch import edited_fingerprints, following

# Credentials made up for these tests.
KEY = "AKIA" + "Q" * 16
HEX = "0a" * 12
TEXTS = [
    f'token = "{HEX}" end', f"é {KEY}x{HEX}", "secret: ab", "token: token: abcdefgh", f"{HEX[:-1]}api_key=abcdefgh", "", None,
    "PASSWORD='hunter22' passwd=x", "-----BEGIN RSA PRIVATE KEY-----", f'token = "{HEX}" end', "nothing here",
]
EXPECTED = [
    "assign:0:33,hex:9:33", "access:2:22,hex:23:47", "", "", "assign:23:39,hex:0:24", "", "", "assign:0:18", "private:0:31", "assign:0:33,hex:9:33", "",
]


def spans_of(rows):
    return {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.spans) for r in rows}


def test_spans_and_ledger(make_docs, scratch, spark):
    docs = make_docs(TEXTS, extra=True)
    ledger = f"{scratch}/ledger"
    got = spans_of(scan_secrets(docs, ledger).collect())
    assert {i: sorted(v.split(",")) for i, v in got.items()} == {i: sorted(v.split(",")) for i, v in enumerate(EXPECTED)}
    known = spark.read.parquet(ledger)
    assert known.count() == len({t or "" for t in TEXTS})
    again = spans_of(scan_secrets(make_docs([*TEXTS, "fresh text"]), ledger).collect())
    assert {i: again[i] for i in got} == got
    assert spark.read.parquet(ledger).count() == len({t or "" for t in TEXTS}) + 1


def test_redacted_texts_hold_no_secret(make_docs, scratch):
    docs = make_docs(TEXTS)
    found = scan_secrets(docs, f"{scratch}/one").drop("blob")
    clean = docs.join(found, "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("text"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == '[redacted]" end' and texts[1] == "é [redacted]x[redacted]" and texts[4] == "[redacted]" and texts[10] == TEXTS[10]
    assert all(not s for s in spans_of(scan_secrets(clean, f"{scratch}/two").collect()).values())


def test_private_keys_are_redacted_to_their_end(make_docs, scratch):
    random.seed(5)
    base64 = lambda n: "".join(random.choices(string.ascii_letters + string.digits + "+/", k=n))
    lines = [base64(64) for _ in range(12)] + [base64(9) + "="]  # keys made up for this test
    long = [base64(64) for _ in range(8000)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    block = "PGP PRIVATE KEY BLOCK-----"
    body = "\n".join(lines)
    keys = [
        f"{begin}\n{body}\n{end}", f"{begin}\n{headers}{body}\n{end}", f"{begin}\\n" + "\\n".join(lines) + f"\\n{end}", f"{begin} {' '.join(lines)} {end}",
        f"-----BEGIN {block}\nVersion: 1\n\n{body}\n=aB3d\n-----END {block}", "\n> ".join([begin, *lines, end]), "\n".join([begin, *long, end]),
        f"{begin}\n{body}", f"{begin}\n{headers}{body}", f"-----BEGIN {block}\n\n{body}\n=aB3d", "\n".join([begin, *long]), f"{begin}\n{lines[0]}\n{lines[1][:7]}", begin,
    ]
    docs = make_docs([f"before {key}\nand after" for key in keys] + [f"{keys[7]}\n{keys[0]}\nand {keys[0]} after"])
    found = scan_secrets(docs, f"{scratch}/keys").drop("blob")
    clean = {r.doc_id: r.text for r in docs.join(found, "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert clean == {**{i: "before [redacted]\nand after" for i in range(len(keys))}, len(keys): "[redacted]\n[redacted]\nand [redacted] after"}


def test_text_between_key_lines_stays(make_docs, scratch):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    prose = " It is followed by lines of base64 that nobody should ever publish anywhere." * 200
    texts = [f"A key starts with {begin}.{prose} Then comes {end} and that is all.", f"{begin}\n{'aB3/' * 16}\nThe key was cut here.{prose}\n{end}"]
    docs = make_docs(texts)
    found = scan_secrets(docs, f"{scratch}/prose").drop("blob")
    clean = [r.text for r in docs.join(found, "doc_id").orderBy("doc_id").select(redact(F.col("text"), F.col("spans")).alias("text")).collect()]
    assert clean == [texts[0].replace(begin, "[redacted]"), f"[redacted]\nThe key was cut here.{prose}\n{end}"]


def test_fingerprints_match_brute_force(make_docs):
    texts = ["", None, "a", "one line of text " * 40, "first\nsecond\nthird\nfourth", "first\nsecond\nthird\nfourth", "same\n" * 50, "é日😀" * 100]
    plain = [t or "" for t in texts]

    def blocks(text):
        return Counter(line[k : k + 120] for line in text.split("\n") for k in range(0, len(line), 120))

    def alike(a, b):
        a, b = blocks(a), blocks(b)
        total = a.total() + b.total()
        return round(1 - ((a - b) + (b - a)).total() / total, 9) if total else 1.0

    rows = {r.doc_id: r for r in edited_fingerprints(make_docs(texts, extra=True)).collect()}
    for i, text in enumerate(plain):
        after = plain[i - 1]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (round(rows[i].near_edited, 9), round(rows[i].near_next, 9)) == (alike(text, edited), alike(text, after))
    assert rows[4].fingerprint == rows[5].fingerprint != rows[3].fingerprint
    assert edited_fingerprints(make_docs([])).count() == 0


def test_next_document_of_ids_far_apart(spark):
    ids = sorted([-(2**63), -5, *range(100, 400), 10**12, 2**63 - 1], reverse=True)
    found = following(spark.createDataFrame([(i, 1) for i in ids], "doc_id long, n_chars long")).collect()
    assert {r.doc_id: r.follower for r in found} == dict(zip(ids, [*ids[1:], ids[0]])) and len(found) == len(ids)
