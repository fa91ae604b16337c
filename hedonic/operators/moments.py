"""Second-moment aggregation: Z'Z per group for Z = [1, slots..., label].

Least squares, elastic net, cross-validation and every forward-selection
candidate need only these moments, so all work that grows with the row
count is one Spark aggregation:

1. ``mapInArrow`` builds Z for each batch from the compact design inputs
   (a level per categorical block, a double per numeric term) and
   accumulates Z'Z per group for the whole partition in NumPy.
2. Each partition emits the filled cells of the upper triangle per group as
   ``(group, cell, value)``; ``groupBy(group, cell).sum()`` merges the
   partials across partitions.

The merged matrices are model-sized ((p+2)^2 per group) and are the only
thing collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import level_text
from hedonic.operators.features import Design, term_value
from hedonic.session import batches_by_rows


# Most cells of the dense row matrix Z that a task holds at once.
DENSE_CELLS = 4_000_000


@dataclass
class Moments:
    """Z'Z of one group, Z = [1, x_1..x_p, y] measured from ``origin``.

    An origin inside the data keeps the digits that sums of squares lose when
    values are large beside their spread, such as years; without one, values
    are measured from zero."""

    about: np.ndarray
    origin: np.ndarray | None = None

    def __post_init__(self):
        if self.origin is None:
            self.origin = np.zeros(len(self.about))

    @classmethod
    def empty(cls, slots: int) -> "Moments":
        """Moments of no rows for ``slots`` features."""
        return cls(np.zeros((slots + 2, slots + 2)))

    def measured_from(self, origin: np.ndarray) -> "Moments":
        """The same rows, measured from another origin."""
        shift = np.eye(len(origin))
        shift[0] += self.origin - origin
        return Moments(shift.T @ self.about @ shift, origin)

    @property
    def gram(self) -> np.ndarray:
        """Z'Z of the values themselves."""
        return self.measured_from(np.zeros(len(self.origin))).about if self.origin.any() else self.about

    @property
    def n(self) -> float:
        return float(self.about[0, 0])

    @property
    def p(self) -> int:
        return self.about.shape[0] - 2

    def centred(self):
        """(n, mean x, mean y, Cxx, cxy, syy) with Cxx = sum (x - mean)(x - mean)'."""
        g = self.about
        n = g[0, 0]
        sx, sy = g[0, 1:-1], g[0, -1]
        xtx, xty, yty = g[1:-1, 1:-1], g[1:-1, -1], g[-1, -1]
        if n <= 0:
            p = self.p
            return n, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0
        cxx = xtx - np.outer(sx, sx) / n
        cxy = xty - sx * sy / n
        syy = yty - sy * sy / n
        return n, self.origin[1:-1] + sx / n, self.origin[-1] + sy / n, cxx, cxy, syy

    def subset(self, slots: np.ndarray) -> "Moments":
        """Moments of the intercept, the chosen slots and the label."""
        idx = np.concatenate([[0], 1 + np.asarray(slots, dtype=int), [self.about.shape[0] - 1]])
        return Moments(self.about[np.ix_(idx, idx)], self.origin[idx])

    def __add__(self, other: "Moments") -> "Moments":
        if not self.n:
            return other
        same = np.array_equal(self.origin, other.origin)
        return Moments(self.about + (other if same else other.measured_from(self.origin)).about, self.origin)

    def __sub__(self, other: "Moments") -> "Moments":
        """Moments without the rows of ``other``."""
        return Moments(self.about - other.measured_from(self.origin).about, self.origin)


def _factor_columns(design: Design) -> dict[str, str]:
    """Design input that holds each factor of a product: a block's own, or ``f<k>``."""
    own = {b.name: f"t{i}" for i, b in enumerate(design.blocks)}
    factors = dict.fromkeys(name for pair in design.products for name in pair)
    return {name: own.get(name, f"f{k}") for k, name in enumerate(factors)}


def _partial_gram_fn(design: Design, start_row: dict[str, float]):
    """The partition function, the width of Z and its origin: the values of
    ``start_row`` in numeric slots and the label, zero in those of levels.
    It is a self-contained partition function (it captures only plain tuples,
    so Python workers need nothing but NumPy and Arrow to run it)."""
    factors = _factor_columns(design)
    columns = list(dict.fromkeys(factors.values()))
    left, right = ([columns.index(factors[pair[side]]) for pair in design.products] for side in (0, 1))
    offsets, levels = [], []
    pos = 1
    for b in design.blocks:
        offsets.append((b.kind, pos, b.width, b.weight is not None))
        # A factor of a product comes as its index already.
        levels.append(None if b.name in factors else pa.array(b.levels[: b.width], pa.string()))
        pos += b.width
    product_pos = pos
    d = design.width + 2
    origin = np.zeros(d)
    for i, (kind, start, _, _) in enumerate(offsets):
        if kind != "categorical":
            origin[start] = start_row.get(f"t{i}", 0.0)
    if columns:
        first = np.array([start_row.get(c, 0.0) for c in columns])
        origin[product_pos:-1] = first[left] * first[right]
    origin[-1] = start_row.get("_y", 0.0)
    step = max(1, DENSE_CELLS // d)

    def number(column: pa.Array) -> np.ndarray:
        return column.cast(pa.float64()).to_numpy(zero_copy_only=False)

    def build(rows: pa.RecordBatch) -> np.ndarray:
        z = np.zeros((len(rows), d))
        z[:, 0] = 1.0
        for i, (kind, start, width, weighted) in enumerate(offsets):
            col = rows[f"t{i}"]
            if kind != "categorical":
                z[:, start] = number(col)
            elif width:
                index = col.cast(pa.int32()) if levels[i] is None else pc.index_in(col, levels[i].cast(col.type))
                index = pc.fill_null(index, width).to_numpy()
                at = np.flatnonzero(index < width)
                z[at, start + index[at]] = number(rows[f"w{i}"])[at] if weighted else 1.0
        if columns:
            values = np.column_stack([number(rows[c]) for c in columns])
            z[:, product_pos:-1] = values[:, left] * values[:, right]
        z[:, -1] = number(rows["_y"])
        z -= origin
        return z

    def fn(batches):
        acc: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                z, groups = build(part), part["_g"].dictionary_encode()
                codes = pc.fill_null(groups.indices, -1).to_numpy()
                for code, g in enumerate(groups.dictionary.to_pylist()):
                    of_group = z[codes == code]
                    acc[g] = acc.get(g, 0) + of_group.T @ of_group
        for g, gram in acc.items():
            i, j = np.nonzero(np.triu(gram))
            yield pa.RecordBatch.from_arrays(
                [pa.array([g] * len(i), pa.string()), pa.array(i * d + j, pa.int64()), pa.array(gram[i, j])], ["_g", "cell", "value"]
            )

    return fn, d, origin


def _level_gram_fn(coded: int, origin: np.ndarray):
    """The partition function of ``level_moments``.  Columns of Z are named by their
    number (intercept, numerics, label) or, for a level, ``<block>:<level>``."""
    plain = len(origin)

    def fn(batches):
        slots: dict[tuple[int, str], int] = {}
        rows, acc = np.zeros(0), {}
        for batch in batches:
            at = np.empty((len(batch), coded), dtype=np.int64)
            for i in range(coded):
                column = batch[f"t{i}"].dictionary_encode()
                found = [slots.setdefault((i, level), len(slots)) for level in column.dictionary.to_pylist()]
                at[:, i] = np.array([*found, -1])[pc.fill_null(column.indices, len(found)).to_numpy()]
            width = plain + len(slots)
            at[at < 0] = len(slots)  # a missing level: a column that is cut off again
            rows = np.pad(rows, (0, len(slots) - len(rows))) + np.bincount(at.ravel(), minlength=len(slots) + 1)[:-1]
            numbers = np.ones((len(batch), plain))
            for k in range(1, plain):
                numbers[:, k] = batch[f"n{k}"].to_numpy(zero_copy_only=False)
            complete = ~np.isnan(numbers).any(axis=1)
            numbers -= origin
            groups = batch["_g"].dictionary_encode()
            codes = pc.fill_null(groups.indices, -1).to_numpy()
            step = max(1, DENSE_CELLS // width)
            for code, g in enumerate(groups.dictionary.to_pylist()):
                members = np.flatnonzero(complete & (codes == code))
                gram = acc.get(g, np.zeros((0, 0)))
                acc[g] = gram = np.pad(gram, (0, width - len(gram))) if len(gram) < width else gram
                for start in range(0, len(members), step):
                    part = members[start : start + step]
                    z = np.zeros((len(part), width + 1))
                    z[:, :plain] = numbers[part]
                    z[np.arange(len(part))[:, None], plain + at[part]] = 1.0
                    z = z[:, :width]
                    gram += z.T @ z
        names = pa.array([*map(str, range(plain)), *(f"{i}:{level}" for i, level in slots)], pa.string())
        out = ["_g", "i", "j", "value"]
        levels = names.slice(plain)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(levels), pa.string()), levels, levels, pa.array(rows)], out)
        for g, gram in acc.items():
            i, j = np.nonzero(np.triu(gram))
            yield pa.RecordBatch.from_arrays([pa.array([g] * len(i), pa.string()), names.take(pa.array(i)), names.take(pa.array(j)), pa.array(gram[i, j])], out)

    return fn


def level_moments(
    df: DataFrame, categorical: list[str], numeric: list[str], label: str, group: str
) -> tuple[dict[str, tuple[str, ...]], dict[str, Moments]]:
    """The level dictionary of ``df`` and its moments per value of ``group``, in one pass.

    Tasks give every level that they meet a slot of its own, so the dictionary need not
    be known before.  Its levels are ranked as by ``fit_level_dictionary``; the moments
    have the slots of ``categorical`` without their baselines, then those of ``numeric``,
    and leave out the rows that ``moment_matrices`` leaves out."""
    numbers = [F.col(c).cast("double").alias(f"n{k}") for k, c in enumerate([*numeric, label], 1)]
    complete = F.lit(True)
    for c in [*numeric, label]:
        complete &= F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    first = df.where(complete).select(*numbers).head(1)
    origin = np.array([0.0, *(first[0] if first else [0.0] * len(numbers))])
    texts = [level_text(df, c, None).alias(f"t{i}") for i, c in enumerate(categorical)]
    rows = df.select(F.col(group).cast("string").alias("_g"), *texts, *numbers)
    partials = rows.mapInArrow(_level_gram_fn(len(categorical), origin), "_g string, i string, j string, value double")
    with batches_by_rows(df.sparkSession):
        table = partials.groupBy("_g", "i", "j").agg(F.sum("value").alias("value")).toPandas()

    met: list[list[tuple[float, str]]] = [[] for _ in categorical]
    for name, n in table.loc[table["_g"].isna(), ["i", "value"]].itertuples(index=False):
        block, _, level = name.partition(":")
        met[int(block)].append((-n, level))
    levels = {c: tuple(level for _, level in sorted(found)) for c, found in zip(categorical, met)}
    names = ["0", *(f"{i}:{level}" for i, c in enumerate(categorical) for level in levels[c][:-1]), *map(str, range(1, len(origin)))]
    at, d = {name: k for k, name in enumerate(names)}, len(names)
    start = np.concatenate([np.zeros(d - len(origin) + 1), origin[1:]])
    out = {}
    for g, part in table.groupby("_g", sort=False):
        i, j = part["i"].map(at), part["j"].map(at)
        used = (i.notna() & j.notna()).to_numpy()
        half = np.zeros((d, d))
        # Tasks meet levels in different orders, so a cell may come from either side of the diagonal.
        np.add.at(half, (i[used].to_numpy(dtype=np.int64), j[used].to_numpy(dtype=np.int64)), part["value"].to_numpy()[used])
        out[g] = Moments(half + half.T - np.diag(np.diag(half)), start)
    return levels, out


def moment_matrices(df: DataFrame, design: Design, label: str, group: str) -> dict[str, Moments]:
    """Z'Z per value of ``group`` over the rows of ``df``.

    Rows with a missing numeric term or label are left out (they cannot
    enter a least-squares fit); a missing or unseen level gives an
    all-zero block, as in scoring.  Each task of the input emits the filled
    cells of one partial matrix per group: about half a megabyte for 300
    slots, little beside the rows it read.  Values are measured from those of
    the first row found, so ``df`` should be a stored table.
    """
    # Products are formed in the tasks' arrays: as columns, a few hundred of them outgrow generated code.
    # So are level indexes, which Arrow looks up faster, but for those that a product needs.
    factors = _factor_columns(design)
    inputs = [F.col(group).cast("string").alias("_g"), F.col(label).cast("double").alias("_y")]
    for i, b in enumerate(design.blocks):
        text = b.kind == "categorical" and b.name not in factors
        inputs.append((level_text(df, b.name, None) if text else term_value(df, design, b.name)).alias(f"t{i}"))
        inputs += [term_value(df, design, b.weight).alias(f"w{i}")] if b.weight else []
    frame = df.select(*inputs, *[F.col(name).cast("double").alias(c) for name, c in factors.items() if c[0] == "f"])
    numeric = [c for c, b in zip([f"t{i}" for i in range(len(design.blocks))], design.blocks) if b.kind != "categorical"]
    numeric += [f"w{i}" for i, b in enumerate(design.blocks) if b.weight]
    numeric += [*factors.values(), "_y"]
    cond = F.lit(True)
    for c in dict.fromkeys(numeric):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    frame = frame.where(cond)
    first = frame.select(*dict.fromkeys(numeric)).head(1)
    fn, d, origin = _partial_gram_fn(design, first[0].asDict() if first else {})
    partials = frame.mapInArrow(fn, "_g string, cell bigint, value double")
    merged = partials.groupBy("_g", "cell").agg(F.sum("value").alias("value"))
    out: dict[str, Moments] = {}
    with batches_by_rows(df.sparkSession):
        table = merged.toPandas()
    for g, part in table.groupby("_g", sort=False):
        i, j = np.divmod(part["cell"].to_numpy(dtype=np.int64), d)
        gram = np.zeros((d, d))
        gram[i, j] = part["value"].to_numpy()
        gram[j, i] = part["value"].to_numpy()
        out[g] = Moments(gram, origin)
    return out
