"""Personal data, secrets and edited texts against plain loops.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import time

from hedonic.llm import fingerprints, personal_data, secrets
from hedonic.llm.tables import materialize

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(FORMATS.items()) for m in re.finditer(p, text) if passes(k, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def as_tuples(spans):
    return [(s.kind, s.start, s.end) for s in spans]


def test_fixed_formats_equal_plain_patterns(spark):
    rng = random.Random(1)
    parts = ["4111 1111 1111 1111", "+1 (017) 555-7713", "a.b@c.example.com", "10.0.0.255", "1.2.3.400", "é", "@", ".", "+", "-", " ", "7", "x", "@b.c", "𝄞", "\n", "00000000000000"]
    texts = [(i, "".join(rng.choice(parts) for _ in range(rng.choice((3, 30, 600))))) for i in range(300)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = {r.doc_id: as_tuples(r.s) for r in frame.select("doc_id", personal_data.checked_spans(frame.text).alias("s")).collect()}
    assert got == {i: plain_spans(t) for i, t in texts}


def test_unmarked_phones_and_addresses_are_found(spark):
    """A third of the phones lack their +, a third of the addresses their @; long numbers inside names stay."""
    rng = random.Random(2)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts, hidden, clean = [], set(), 0
    for i in range(600):
        before = " ".join(rng.choice(("over", "the", "hill", "é", "and", "far")) for _ in range(rng.randrange(3, 9))) + " "
        phone, address = f"{rng.randrange(1, 9)} ({number(3)}) 555-{number(4)}", f"p.q{i}"
        marked = i % 3 > 0
        phone, address = (f"+{phone}", f"{address}@mail.example.com") if marked else (phone, f"{address} (at) mail.example.com")
        text = f"{before}{phone} or {address} part{number(9)}x"
        texts.append((i, text))
        if not marked:
            hidden |= {(i, text.index(phone), text.index(phone) + len(phone)), (i, text.index(address), text.index(address) + len(address))}
    # One text with very many addresses takes seconds, not minutes.
    texts.append((-1, " ".join(f"mail a.b{i}@mail{i}.example.com" for i in range(16_000))))
    begun = time.monotonic()
    rows = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert time.monotonic() - begun < 90
    assert next(len(r.checked) for r in rows if r.doc_id == -1) == 16_000
    added = {(r.doc_id, s.start, s.end) for r in rows for s in r.spans if s.kind.startswith("likely")}
    assert len(added & hidden) >= 0.95 * len(hidden) and len(added & hidden) >= 0.95 * len(added)


def test_redaction_trees_learn_from_every_candidate(spark, monkeypatch):
    """Each of 40,000 made-up long numbers counts, not just the first of them."""
    texts = spark.range(40_000).selectExpr("id as doc_id", "concat('part', 100000000 + id, 'x, +1 (017) 555-', 1000 + id % 9000) as text")
    stored = {}
    keep = lambda df, name: stored.setdefault(name, materialize(df, name))
    monkeypatch.setattr(personal_data, "materialize", keep)
    personal_data.find_personal_data(texts)
    learned = stored["redaction_candidates"].groupBy("label").agg({"n": "sum"}).collect()
    assert {r[0]: r[1] for r in learned} == {0.0: 40_000, 1.0: 80_000}


def test_secret_patterns_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["password", "API_key", "apikey", "token", '"', "'", " ", ":", "=", "abc12.", "AKIA", "ABCDEFGHIJKLMNOP", "0a1b2c3d4e5f", "é", "\n", "Secret=hunter22"]
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.choice((4, 40))))
        plain = [("assign", *m.span()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[1]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = [s for s in secrets.secret_spans(text) if s[0] != "novel"]
        assert got == sorted(plain, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_unbroken_foreign_script_is_read_once():
    run = "".join(random.Random(4).choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=20))
    text = ("漢字仮名交じり文" * 27 + run) * 4000
    begun = time.monotonic()
    assert secrets.candidates(text) == [] and len(text) > 900_000
    assert time.monotonic() - begun < 20


def test_next_documents_follow_by_id(spark):
    rng = random.Random(5)
    texts = {i: " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(40))) for i in rng.sample(range(-500, 5000), 300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    ids = sorted(texts)
    later = dict(zip(ids, ids[1:] + ids[:1]))
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(fingerprints.fingerprint(docs), docs).collect()}
    assert got == {i: texts[later[i]] for i in ids}


def test_edited_texts_have_the_beginning_of_the_next(spark, sf_tiny):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect()}
    ids = sorted(texts)
    edited = {}
    for one, other in zip(ids, ids[1:] + ids[:1]):
        quarter = len(texts[one]) // 4
        edited[one] = hashlib.sha256((texts[one][: len(texts[one]) - quarter] + texts[other][:quarter]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in fingerprints.document_fingerprints(spark, sf_tiny).collect()} == edited
