"""Secrets in texts: fixed patterns, and strings that their surroundings don't explain.

Besides assignments, access keys and long hexadecimal runs, a string in a
sensitive context is reported when it compresses badly given what stands
around it: its marginal zstandard bytes, with the surrounding text and common
identifiers as the dictionary, are nearly those of a random string of the same
length and alphabet.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import read

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
#: Shortest value of an assignment that counts.
ASSIGN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Signs, digits and changes of case begin and end the words of a name.
_BEGIN = r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"
_END = r"(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"
#: A name with a sensitive word and the rest of what may stand between it and a secret.
CONTEXT = re.compile(
    rf"\b(?=\w*?{_BEGIN}(?i:auth|pass|api|(?:bearer|credentials?|private|pwd|secrets?|tokens?|access|keys?|signature)(?-i:{_END})))\w++"
    r"(?=[^\n]{0,24}?[\s\"'=:({\[]([A-Za-z0-9+/_=-]{16,}))",
    re.ASCII,
)
#: What a secret and its name may consist of, and how far before it the name may end.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
REACH = 25
#: Words that code uses around secrets without being secret.
IDENTIFIERS = (
    "authorization authentication credential configuration environment variable parameter private_key public_key "
    "access_token refresh_token client_secret client_id session_id user_name password_hash secret_access_key "
    "getElementById addEventListener toString constructor prototype function return undefined https://www. http:// "
    "BEGIN END RSA PRIVATE KEY ssh-rsa Bearer Basic abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
).encode()
SURROUNDINGS = 2000
#: Share of a random string's marginal bytes from which a string counts as unexplained.
NOVELTY = 0.85
#: Hexadecimal digits of either case, then the sorts of characters that other alphabets consist of.
HEX_DIGITS = ("0123456789abcdef", "0123456789ABCDEF")
SORTS = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_=-")


def random_like(secret: str) -> str:
    """A random string of the same length and alphabet, always the same one."""
    used = set(secret)
    alphabet = next((h for h in HEX_DIGITS if used <= set(h)), None) or "".join(s for s in SORTS if used & set(s))
    return "".join(random.Random(len(secret)).choices(alphabet, k=len(secret)))


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds to its surroundings, as a share of what a random string adds.

    Other copies of the string don't explain it and are taken out of the surroundings.
    """
    secret, reach = text[start:end], SURROUNDINGS + end - start
    before = text[max(0, start - reach) : start].replace(secret, "")[-SURROUNDINGS:]
    after = text[end : end + reach].replace(secret, "")[:SURROUNDINGS]
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + f"{before}\n{after}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False)
    empty, own, other = (len(press.compress(s.encode())) for s in ("", secret, random_like(secret)))
    return (own - empty) / (other - empty)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of strings that follow a sensitive name and mix digits with letters."""
    found, last = [], 0
    for run in RUN.finditer(text):
        if not re.search("[0-9]", run[0]):
            continue
        # The name may begin before the reach; names are ASCII.
        low = max(0, run.start() - REACH)
        while low and text[low - 1].isascii() and (text[low - 1] == "_" or text[low - 1].isalnum()):
            low -= 1
        for m in CONTEXT.finditer(text, low, run.end()):
            start, end = m.span(1)
            if start >= last and re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1]):
                found.append((start, end))
                last = end
            if end == run.end():
                break
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start, then kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_VALUE]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for start, end in candidates(text):
        if not any(s < end and start < e for _, s, e in spans) and novelty(text, start, end) >= NOVELTY:
            spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _find(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "")] for t in texts.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def find_secrets(text: str = "text") -> Column:
    """The secret spans of a text column, as an array of (kind, start, end).  A null or empty text has none."""
    return F.arrow_udf(_find, "array<struct<kind:string,start:int,end:int>>")(F.col(text).cast("string"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document, with counts and a digest of those found by fixed patterns."""
    spans = F.col("found")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", find_secrets().alias("found"))
        .select(
            "doc_id",
            *map(count, KINDS[:3]),
            F.sha2(span_text(F.filter(spans, lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
            span_text(spans).alias("spans"),
        )
    )
