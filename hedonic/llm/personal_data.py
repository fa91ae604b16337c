"""Personal data in texts: fixed formats, and candidates that boosted trees accept.

Email addresses, IP addresses, payment cards and international phone numbers
are found by their formats and checks.  Beyond these, generators propose
everything that looks like an address or a longer number.  Gradient-boosted
trees learn from the checked finds, also as written without their + or @,
which candidates are personal data, by their shape and the words before them,
and a threshold calibrated for precision decides which spans are added.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.arrays import let, sums_before
from hedonic.llm.tables import materialize, read

#: Formats, written so that a long run of characters is read once: matches are those of the plain patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Generators: anything around an @ or a stand-in for it, the host with a dot; seven digits or more with up to two separators between.
ADDRESS_LIKE = r"(?:\G|(?<![^\s<>,;]))[^\s@<>,;]++\x20?(?:@|\(at\)|\[at\])\x20?[^\s@<>,;.]++\.[^\s@<>,;]++"
NUMBER_LIKE = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6}(?:[\x20().-]{0,2}[0-9])*+"
#: What gives a candidate away, and how it is written without it.
MARKS = {"address": ("\\x20?@\\x20?", " (at) "), "number": (r"^\+", "")}
#: Words before a candidate that announce personal data.
ANNOUNCED = r"(?i)\b(?:e-?mail|contact|tel|phone|call|fax|mobile|card|visa|account|address|ssn|ip|id)\b[^\n]{0,12}$"
BEFORE = 24

FEATURES = (
    "is_address", "chars", "digits", "letters", "dots", "hyphens", "spaces", "brackets", "plus",
    "glued_before", "glued_after", "announced",
)
PRECISION = 0.95


def spans_of(text: Column, pattern: str, describe: Callable[..., Column]) -> Column:
    """Leftmost non-overlapping matches, each as ``describe(start, end, match, before, after)``.

    Positions are code points.  ``before`` holds up to ``BEFORE`` characters
    since the start of the match before, ``after`` the next character.  All
    come from the pieces between matches, so the text is walked only once.
    """

    def described(pieces: Column, matches: Column, begins: Column) -> Column:
        def of(match: Column, i: Column) -> Column:
            start = begins[i] + F.length(pieces[i])
            before = F.right(F.concat(F.coalesce(F.get(matches, i - 1), F.lit("")), pieces[i]), F.lit(BEFORE))
            following = F.when(pieces[i + 1] == "", F.coalesce(F.get(matches, i + 1), F.lit(""))).otherwise(pieces[i + 1])
            return describe(start, start + F.length(match), match, before, F.substring(following, 1, 1))

        return F.transform(matches, of)

    def placed(pieces: Column, matches: Column) -> Column:
        begins = sums_before(F.transform(matches, lambda match, i: F.length(pieces[i]) + F.length(match)))
        return let(begins, lambda begins: described(pieces, matches, begins))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(F.split(text, pattern, -1), lambda pieces: let(matches, lambda matches: placed(pieces, matches)))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small(part: Column) -> Column:
    """Whether digits name a number of at most 255."""
    significant = F.regexp_replace(part, "^0+", "")
    return (F.length(significant) < 3) | ((F.length(significant) == 3) & (significant <= "255"))


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), _small),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _none() -> Column:
    return F.array().cast("array<struct<kind:string,start:int,end:int>>")


def checked_spans(text: Column) -> Column:
    """Spans (kind, start, end) of the fixed formats that pass their checks, by start, then kind."""

    def of(kind: str, pattern: str, sign: Column) -> Column:
        span = lambda start, end, match, before, after: F.when(
            VALID[kind](match), F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        )
        return F.when(sign, F.array_compact(spans_of(text, pattern, span))).otherwise(_none())

    digit = text.rlike("[0-9]")
    return in_order(
        F.concat(of("email", EMAIL, F.contains(text, F.lit("@"))), of("ip", IP, digit), of("card", CARD, digit), of("phone", PHONE, F.contains(text, F.lit("+"))))
    )


def in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed, added kinds last."""
    rank = lambda s: F.coalesce(*[F.when(s["kind"] == k, F.lit(i)) for i, k in enumerate(KINDS)], F.lit(len(KINDS)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _overlaps(start: Column, end: Column, spans: Column) -> Column:
    """Whether start..end overlaps one of ``spans``, which are in order and apart from each other: a binary search."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(30, -1, -1)]), lambda step: step <= F.size(spans))
    last = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get(spans, at + step)["start"] < end, at + step).otherwise(at))
    return F.coalesce(F.get(spans, last)["end"] > start, F.lit(False))


def _features(kind: str, match: Column, before: Column, after: Column) -> Column:
    """The numbers named in ``FEATURES``."""
    without = lambda chars: (F.length(match) - F.length(F.regexp_replace(match, chars, ""))).cast("double")
    return F.array(
        F.lit(float(kind == "address")), F.length(match).cast("double"), without("[0-9]"), without("[A-Za-z]"), without(r"\."), without("-"),
        without(" "), without(r"[()\[\]]"), without(r"\+"), before.rlike(r"[\p{L}\p{N}_/=-]$").cast("double"),
        after.rlike(r"^[\p{L}\p{N}_/=-]").cast("double"), before.rlike(ANNOUNCED).cast("double"),
    )


def candidate_spans(text: Column, checked: Column) -> Column:
    """Candidates (kind, start, end, known, x, unmarked), which may overlap.

    ``known`` tells whether one overlaps a span of ``checked``.  ``x`` holds
    the numbers named in ``FEATURES``; ``unmarked`` holds those of a known
    candidate as if written without its + or @, and is null for others.
    """

    def described(kind: str, by_kind: Column):
        def of(start: Column, end: Column, match: Column, before: Column, after: Column) -> Column:
            known = F.exists(by_kind, lambda spans: _overlaps(start, end, spans))
            mark, instead = MARKS[kind]
            unmarked = F.when(known & match.rlike(mark), _features(kind, F.regexp_replace(match, mark, instead), before, after))
            return F.struct(
                F.lit(f"likely_{kind}").alias("kind"), start.alias("start"), end.alias("end"), known.alias("known"),
                _features(kind, match, before, after).alias("x"), unmarked.alias("unmarked"),
            )

        return of

    def found(by_kind: Column) -> Column:
        none = F.array().cast("array<struct<kind:string,start:int,end:int,known:boolean,x:array<double>,unmarked:array<double>>>")
        return F.concat(
            F.when(text.rlike(r"@|\(at\)|\[at\]"), spans_of(text, ADDRESS_LIKE, described("address", by_kind))).otherwise(none),
            F.when(text.rlike("[0-9]"), spans_of(text, NUMBER_LIKE, described("number", by_kind))).otherwise(none),
        )

    of_kind = lambda kind: F.filter(checked, lambda s: s["kind"] == kind)
    return let(F.array(*map(of_kind, KINDS)), found)


def tree_score(model: GBTClassificationModel, x: Column) -> Column:
    """The margin of boosted trees as a column expression over an array of features."""

    def node(lines: list[str]) -> Column:
        line = lines.pop(0).strip()
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node(lines)
        lines.pop(0)  # the matching Else
        return F.when(F.get(x, F.lit(int(feature))) <= float(bound), low).otherwise(node(lines))

    return sum(node(tree.toDebugString.splitlines()[1:]) * weight for tree, weight in zip(model.trees, model.treeWeights))


def fit_redaction(found: DataFrame, precision: float = PRECISION):
    """Fit the trees and their threshold on ``found`` (text_key, candidates).

    Known candidates are examples of personal data, as they stand and without
    their mark, so that the mark isn't what the trees go by.  Other numbers
    are examples of what isn't.  Those may be finds that the formats miss and
    teach nothing: numbers that words before them announce, or whose digits
    are grouped like those of a known find, and other addresses.  All examples
    are used: those with equal features are one row weighted by their number,
    and each sort weighs half.  A third, kept from the trees, sets the lowest
    threshold from which the share of personal data reaches ``precision``.
    Returns a function from features to acceptance, which accepts nothing
    where a sort is missing.
    """
    one = found.select(F.explode("candidates").alias("c"), "text_key").select(F.xxhash64("text_key", "c.start").alias("rank"), "c.*")
    layout = lambda x: F.slice(x, FEATURES.index("chars") + 1, FEATURES.index("brackets")).alias("layout")
    known = one.where("known").select("rank", F.lit(1.0).alias("label"), F.explode(F.array_compact(F.array("x", "unmarked"))).alias("x"))
    grouped = one.where("unmarked is not null").select(layout(F.col("unmarked"))).where("layout[0] > layout[1]").distinct()
    other = (
        one.where(~F.col("known") & (F.col("x")[FEATURES.index("is_address")] == 0) & (F.col("x")[FEATURES.index("announced")] == 0))
        .select("rank", F.lit(0.0).alias("label"), "x", layout(F.col("x")))
        .join(grouped, "layout", "left_anti")
        .drop("layout")
    )
    fitted = (F.pmod(F.col("rank"), F.lit(3)) > 0).alias("fitted")
    examples = known.unionByName(other).distinct().groupBy(fitted, "label", "x").agg(F.count("*").alias("n"))
    examples = materialize(examples, "redaction_candidates")
    of_sort = {r.label: r.n for r in examples.where("fitted").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(of_sort) < 2:
        return lambda x: F.lit(False)
    share = F.when(F.col("label") == 1, sum(of_sort.values()) / 2 / of_sort[1.0]).otherwise(sum(of_sort.values()) / 2 / of_sort[0.0])
    named = examples.where("fitted").select("label", (F.col("n") * share).alias("weight"), *[F.col("x")[i].alias(name) for i, name in enumerate(FEATURES)])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(named)
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight").fit(rows)
    right, wrong = F.sum(F.col("n") * F.col("label")), F.sum(F.col("n") * (1 - F.col("label")))
    margins = examples.where("not fitted").groupBy(tree_score(model, F.col("x")).alias("margin")).agg(right, wrong)
    judged = sorted(margins.collect(), reverse=True)
    all_right, all_wrong = (max(1, sum(row[i] for row in judged)) for i in (1, 2))
    threshold, right, wrong = None, 0.0, 0.0
    for margin, more_right, more_wrong in judged:
        right, wrong = right + more_right / all_right, wrong + more_wrong / all_wrong
        if right >= precision * (right + wrong):
            threshold = margin
    return (lambda x: F.lit(False)) if threshold is None else (lambda x: tree_score(model, x) >= threshold)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text): (doc_id, checked, spans).

    ``checked`` holds the spans of the fixed formats, ``spans`` these and the
    accepted candidates that overlap none of them.  A null or empty text has
    no spans; repeated rows are found alike; other columns are ignored.
    """
    text = F.col("text")
    found = materialize(
        docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .select("doc_id", "text", checked_spans(text).alias("checked"))
        .select("doc_id", F.xxhash64("text").alias("text_key"), "checked", candidate_spans(text, F.col("checked")).alias("candidates")),
        "personal_data",
    )
    accepted = fit_redaction(found)
    more = F.filter("candidates", lambda c: ~c["known"] & accepted(c["x"]))
    more = F.transform(more, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", "checked", in_order(F.concat("checked", more)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first to start counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(state: Column, s: Column) -> Column:
        replaced = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], replaced).otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, put, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with counts and a digest of what the fixed formats find."""
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(span_text(F.col("checked")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
