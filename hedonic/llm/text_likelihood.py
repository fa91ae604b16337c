"""Log-probabilities of texts under a hidden Markov language model.

A word belongs to the class of its ending.  Latent states emit classes, and a
class emits its words by their corpus counts, so the states stay a small
matrix while every word of the corpus keeps a probability of its own:

    P(text) = P(class sequence | states) * product of P(word | class)

Texts are stored once as packs: word codes of a few thousand texts with the
vocabulary of the pack.  Corpus counts are joined to pack vocabularies, so the
shuffles carry distinct words of a pack and not its tokens.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import materialize, read
from hedonic.llm.words import split_words, word_hashes

STATES = 12
#: Word classes; the last one is the end of a text.
CLASSES = 1 << 14
ENDING = 4
#: Weight of an unseen word of a class, and of every word on top of its count.
SMOOTH = 0.1
PACK_TEXTS = 4000
#: Training runs over pieces of this many words, side by side.
PIECE = 128
#: The corpus is dealt into 64 shares; each round of training takes the next ones, so each text serves once.
ROUNDS = (1, 1, 1, 1, 2, 2, 4, 4, 8, 8, 16, 16)

_PACK = pa.schema(
    [
        ("pack", pa.string()),
        ("doc_id", pa.list_(pa.int64())),
        ("held_out", pa.list_(pa.bool_())),
        ("share", pa.list_(pa.int32())),
        ("n_tokens", pa.list_(pa.int64())),
        ("codes", pa.binary()),
        ("word", pa.list_(pa.int64())),
        ("word_class", pa.list_(pa.int32())),
        ("trained", pa.list_(pa.int64())),
    ]
)
_PACK_DDL = (
    "pack string, doc_id array<long>, held_out array<boolean>, share array<int>, n_tokens array<long>, "
    "codes binary, word array<long>, word_class array<int>, trained array<long>"
)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PACK_TEXTS):
            part = batch.slice(at, PACK_TEXTS)
            counts, words = split_words(part.column("text"))
            # The end of a text is the empty word, which no text contains.
            end = len(words.dictionary)
            codes = np.full(len(words) + len(counts), end, np.int32)
            codes[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words.indices.to_numpy()
            endings = pc.utf8_slice_codeunits(words.dictionary, start=-ENDING, stop=None)
            classes = pd.util.hash_array(endings.to_numpy(zero_copy_only=False).astype(object), categorize=False) if end else np.empty(0, np.uint64)
            train = ~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            trained = np.bincount(codes[np.repeat(train, counts + 1)], minlength=end + 1)
            row = [
                uuid.uuid4().hex,
                part.column("doc_id"),
                part.column("held_out"),
                part.column("share"),
                counts + 1,
                zstandard.compress(codes.tobytes(), 1),
                np.append(word_hashes(words), np.uint64(0)).view(np.int64),
                np.append((classes % np.uint64(CLASSES - 1)).astype(np.int32), np.int32(CLASSES - 1)),
                trained,
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([v], f.type) if not pa.types.is_list(f.type)
                    else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, f.type.value_type) if isinstance(v, np.ndarray) else v)
                    for v, f in zip(row, _PACK)
                ],
                schema=_PACK,
            )


def _codes(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int32)


@dataclass
class HiddenMarkovModel:
    """State probabilities: at the start of a text, anywhere, from state to state, and of each class by state."""

    start: np.ndarray
    anywhere: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """``counts``: rows for start, anywhere, moves, then classes; a column for each state."""
        k = counts.shape[1]
        start, anywhere = ((row + SMOOTH) / (row + SMOOTH).sum() for row in counts[:2])
        move = counts[2 : 2 + k] + SMOOTH
        emit = counts[2 + k :] + SMOOTH / 10
        return cls(start, anywhere, move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def expected_counts(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of texts laid end to end, in pieces of at most ``PIECE`` words."""
        k = len(self.start)
        counts = np.zeros((2 + k + len(self.emit), k))
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(PIECE, lengths[owner] - number * PIECE)
        begins = (np.cumsum(lengths) - lengths)[owner] + number * PIECE
        order = np.argsort(-size, kind="stable")
        size, begins, first = size[order], begins[order], number[order] == 0
        active = np.searchsorted(-size, -np.arange(PIECE), side="left")  # pieces longer than t
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        forward, seen, scales = [], [], []
        state = np.where(first[:, None], self.start, self.anywhere).astype(np.float32)
        for t in range(int(size[0]) if len(size) else 0):
            n = active[t]
            seen.append(classes[begins[:n] + t])
            state = (state[:n] @ move if t else state[:n]) * emit[seen[t]]
            scales.append(state.sum(axis=1, keepdims=True))
            state = state / scales[t]
            forward.append(state)
        behind = np.ones((0, k), np.float32)
        for t in reversed(range(len(forward))):
            n = len(forward[t])
            after = np.ones((n, k), np.float32)
            if len(behind):
                after[: len(behind)] = behind @ move.T
                counts[2 : 2 + k] += self.move * (forward[t][: len(behind)].T @ behind)
            posterior = forward[t] * after
            for j in range(k):
                counts[2 + k :, j] += np.bincount(seen[t], posterior[:, j], len(self.emit))
            counts[1] += posterior.sum(axis=0)
            if not t:
                counts[0] += posterior[first[:n]].sum(axis=0)
            behind = after * emit[seen[t]] / scales[t]
        return counts

    def log10_likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each class sequence, by the scaled forward recursion."""
        order = np.argsort(-lengths, kind="stable")
        size, begins = lengths[order], (np.cumsum(lengths) - lengths)[order]
        total, state = np.zeros(len(lengths)), np.tile(self.start, (len(lengths), 1))
        active = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), side="left")
        for t, n in enumerate(active):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[classes[begins[:n] + t]]
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            total[:n] += np.log10(scale)
        back = np.empty(len(lengths))
        back[order] = total
        return back


def _round_counts(model: HiddenMarkovModel, shares: range):
    """One task's Baum-Welch counts over its texts of the given shares, in bands of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row] for n in ("codes", "word_class", "n_tokens", "share", "held_out")}
                lengths, share, held = (one[n].values.to_numpy(zero_copy_only=False) for n in ("n_tokens", "share", "held_out"))
                taken = (share >= shares.start) & (share < shares.stop) & ~held.astype(bool)
                if taken.any():
                    classes = one["word_class"].values.to_numpy()[_codes(one["codes"].as_py())[np.repeat(taken, lengths)]]
                    counts = model.expected_counts(classes, lengths[taken])
                    total = counts if total is None else total + counts
        if total is not None:
            bands = np.array_split(total.astype(np.float32), 16)
            salt = uuid.uuid4().int % 64
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(16), pa.int32()), pa.array([salt] * 16, pa.int32()), pa.array([b.tobytes() for b in bands], pa.binary())],
                ["band", "salt", "counts"],
            )

    return run


def _added(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.float32).astype(np.float64) for c in group.column("counts"))
    return pa.table({"band": group.column("band")[:1], "salt": group.column("salt")[:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def train(packs: DataFrame, class_counts: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
    """Fit the states by stepwise Baum-Welch: each round adds its counts to half of those so far.

    States start from the corpus counts of the classes, unevenly weighted
    with a fixed seed.
    """
    noise = np.random.default_rng(7)
    counts = np.vstack(
        [
            np.ones((2, states)),
            np.eye(states) * 200 + 1,
            class_counts[:, None] / max(class_counts.sum(), 1) * 1e5 * noise.lognormal(0, 1, (len(class_counts), states)),
        ]
    )
    kept, begin = None, 0
    shape = "band int, salt int, counts binary"
    for width in ROUNDS:
        task_counts = packs.select("codes", "word_class", "n_tokens", "share", "held_out").mapInArrow(
            _round_counts(HiddenMarkovModel.from_counts(counts), range(begin, begin + width)), shape
        )
        begin += width
        # Two levels: many tasks' counts never meet in one group.
        added = task_counts.groupBy("band", "salt").applyInArrow(_added, shape).groupBy("band").applyInArrow(_added, shape)
        bands = {r.band: np.frombuffer(r.counts, np.float32) for r in added.collect()}
        if bands:
            new = np.concatenate([bands[b] for b in sorted(bands)]).astype(float).reshape(counts.shape)
            kept = new if kept is None else kept / 2 + new
            counts = kept
    return HiddenMarkovModel.from_counts(counts)


def _scores(model: HiddenMarkovModel, class_mass: np.ndarray, tokens: int, distinct: int):
    def run(packs: pa.Table, counts: pa.Table) -> pa.Table:
        """``packs`` holds one pack, ``counts`` the corpus count of each of its words."""
        pack = {name: packs.column(name)[0] for name in packs.column_names}
        known = np.zeros(len(pack["word"].values), np.int64)
        known[counts.column("code").to_numpy()] = counts.column("count").to_numpy()
        codes, lengths = _codes(pack["codes"].as_py()), pack["n_tokens"].values.to_numpy()
        classes = pack["word_class"].values.to_numpy()
        owner = np.repeat(np.arange(len(lengths)), lengths)
        per_text = lambda values: np.bincount(owner, values[codes], len(lengths))
        weight = np.log10(known + SMOOTH)
        in_class = weight - np.log10(class_mass[classes])
        n = len(lengths)
        return pa.table(
            {
                "doc_id": pack["doc_id"].values,
                "held_out": pack["held_out"].values,
                "n_tokens": lengths,
                "n_known": per_text((known > 0).astype(float)).astype(np.int64),
                "train_tokens": np.full(n, tokens, np.int64),
                "base_score": per_text(weight) - lengths * math.log10(tokens + SMOOTH * (distinct + 1)),
                "score": model.log10_likelihood(classes[codes], lengths) + per_text(in_class),
            }
        )

    return run


def score_texts(docs: DataFrame, held_out: str = "false") -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), its end included.

    Rows for which the SQL condition ``held_out`` holds are scored but not
    learned from; a null condition counts as false.  ``base_score`` is that of
    smoothed single-word counts.  A null text is empty: one token, the end.
    Repeated rows count and are scored each on their own; without any row to
    learn from, all words are unseen.  Other columns are ignored.
    """
    packs = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("text").cast("string").alias("text"),
            F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(64)).cast("int").alias("share"),
        ).mapInArrow(_packs, _PACK_DDL),
        "text_packs",
    )
    vocabulary = packs.select("pack", F.posexplode(F.arrays_zip("word", "word_class", "trained"))).select(
        "pack", F.col("pos").alias("code"), "col.*"
    )
    totals = materialize(
        vocabulary.where("trained > 0").groupBy("word").agg(F.sum("trained").alias("count"), F.first("word_class").alias("word_class")),
        "word_counts",
    )
    mass, class_counts, distinct = np.full(CLASSES, SMOOTH), np.zeros(CLASSES), 0
    for row in totals.groupBy("word_class").agg(F.sum("count").alias("count"), F.count("*").alias("words")).collect():
        mass[row.word_class] += row["count"] + SMOOTH * row.words
        class_counts[row.word_class] = row["count"]
        distinct += row.words
    model = train(packs, class_counts)
    replies = vocabulary.join(totals.select("word", "count"), "word").select(F.col("pack").alias("of_pack"), "code", "count")
    return (
        packs.drop("share", "trained")
        .groupBy("pack")
        .cogroup(replies.groupBy("of_pack"))
        .applyInArrow(
            _scores(model, mass, int(class_counts.sum()), distinct),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by the checksum of doc_id, is held out of training."""
    return score_texts(read(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 10 = 0")
