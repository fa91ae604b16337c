"""Feature encoding: level dictionaries, one-hot blocks, ages, products,
the log label and the stable train/holdout/fold assignment.

Jobs that only code levels join the stored dictionary table.  Models hold
their dictionary (one entry per coefficient) as constant arrays inside Spark
expressions, so encoding a row for them is a projection with no join.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import level_text, safe_ln
from hedonic.operators.profiling import level_counts, level_long
from hedonic.sources.tables import Roles

# Years replaced by the years elapsed at the sale year.
AGE_COLUMNS = ("year_built", "year_remod_add")
AGE_REFERENCE = "yr_sold"


def with_ages(df: DataFrame, columns=AGE_COLUMNS, reference: str = AGE_REFERENCE) -> DataFrame:
    """Replace each year by ``reference - year`` under the same name."""
    return df.withColumns({c: (F.col(reference) - F.col(c)).cast("int") for c in columns if c in df.columns})


def index_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Level dictionary: index by descending row count, ties by level text
    (code-point order); the last index is the all-zero baseline."""
    counts = level_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("level"))
    ranked = counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return ranked.withColumn("is_baseline", F.col("index") == k - 1).select(
        "column_name", "level", "index", "n", "is_baseline"
    )


@dataclass(frozen=True)
class Block:
    """A term of the design: a categorical one-hot block or one numeric."""

    name: str
    kind: str  # "categorical" or "numeric"
    levels: tuple[str, ...] = ()  # index order, baseline last
    weight: str | None = None  # numeric column a moment's slots hold in place of 1

    @property
    def width(self) -> int:
        return max(len(self.levels) - 1, 0) if self.kind == "categorical" else 1

    def slot_levels(self) -> list[str]:
        return list(self.levels[:-1]) if self.kind == "categorical" else [""]


@dataclass(frozen=True)
class Design:
    """Ordered terms of a linear model; slots follow the block order."""

    blocks: tuple[Block, ...]
    products: tuple[tuple[str, str], ...] = field(default=())

    @property
    def width(self) -> int:
        return sum(b.width for b in self.blocks) + len(self.products)

    def block(self, name: str) -> Block:
        return next(b for b in self.blocks if b.name == name)

    def offsets(self) -> dict[str, tuple[int, int]]:
        """term -> (first slot, width), products named 'a*b' last."""
        out, pos = {}, 0
        for b in self.blocks:
            out[b.name] = (pos, b.width)
            pos += b.width
        for a, b in self.products:
            out[f"{a}*{b}"] = (pos, 1)
            pos += 1
        return out

    def slot_names(self) -> list[tuple[str, str]]:
        """(variable, level) of every slot."""
        names = []
        for b in self.blocks:
            names += [(b.name, lv) for lv in b.slot_levels()]
        names += [(f"{a}*{b}", "") for a, b in self.products]
        return names


def fit_level_dictionary(df: DataFrame, columns: list[str]) -> dict[str, tuple[str, ...]]:
    """column -> levels in index order (descending rows, ties by text).

    Level counts are aggregated in Spark and the result, which a model holds
    anyway with one coefficient per level, is ranked on the driver (Python orders text by code point, as Spark orders UTF-8),
    which spares the ranking window ``index_levels`` runs for its report."""
    counts = level_counts(df, columns)
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in counts.collect():
        out[r["column_name"]].append((-r["n"], r["level"]))
    return {c: tuple(lv for _, lv in sorted(v)) for c, v in out.items()}


def build_design(roles: Roles, dictionary: dict[str, tuple[str, ...]], terms: list[str] | None = None,
                 products: tuple[tuple[str, str], ...] = ()) -> Design:
    """Blocks for ``terms`` (default: every modelled categorical then every
    modelled numeric, each in position order)."""
    categorical = roles.model("categorical")
    numeric = roles.model("numeric")
    if terms is None:
        terms = categorical + numeric
    blocks = []
    for t in terms:
        if t in categorical:
            blocks.append(Block(t, "categorical", dictionary[t]))
        else:
            blocks.append(Block(t, "numeric"))
    return Design(tuple(blocks), tuple(products))


def constant_array(values, element: str) -> Column:
    """A constant array, passed as one JSON text however many entries it has."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element}>")


def _level_position(df: DataFrame, column: str, levels: tuple[str, ...]) -> Column:
    """Position of the row's level from 1; 0 when never seen in fitting, null when missing."""
    return F.array_position(constant_array(levels, "string"), level_text(df, column, None)).cast("int")


def index_expr(df: DataFrame, column: str, levels: tuple[str, ...]) -> Column:
    """Index of the row's level; null when missing or never seen in fitting."""
    return F.nullif(_level_position(df, column, levels), F.lit(0)) - 1


def join_level_index(df: DataFrame, levels: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the index of its ``column`` level as ``name``, from the
    dictionary table of ``index_levels``; null for a level it doesn't hold."""
    one = levels.where(F.col("column_name") == column).select(F.col("level").alias("_level"), F.col("index").alias(name))
    return df.withColumn("_level", level_text(df, column, None)).join(one, "_level", "left").drop("_level")


def term_value(df: DataFrame, design: Design, name: str) -> Column:
    """A single-column value of a term: a numeric as double, a categorical by
    its index (the convention of product terms)."""
    blk = next((b for b in design.blocks if b.name == name), None)
    if blk is not None and blk.kind == "categorical":
        return index_expr(df, name, blk.levels).cast("double")
    return F.col(name).cast("double")


def design_frame(df: DataFrame, design: Design, keep: list[Column | str] = ()) -> DataFrame:
    """``keep`` plus the design inputs ``t<i>``, ``w<i>`` (weights) and ``p<j>``.

    Each term's value (a level index or a numeric) is computed once in a
    first projection and products are formed from those columns, so 190
    products do not repeat 380 level lookups per row."""
    names = [b.name for b in design.blocks]
    names += [b.weight for b in design.blocks if b.weight and b.weight not in names]
    for a, c in design.products:
        names += [t for t in (a, c) if t not in names]
    base_cols = []
    for k, name in enumerate(names):
        blk = next((b for b in design.blocks if b.name == name), None)
        if blk is not None and blk.kind == "categorical":
            base_cols.append(index_expr(df, name, blk.levels).alias(f"_b{k}"))
        else:
            base_cols.append(F.col(name).cast("double").alias(f"_b{k}"))
    keep_cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    base = df.select(*keep_cols, *base_cols)
    keep_names = base.columns[: len(keep_cols)]
    pos = {n: k for k, n in enumerate(names)}
    outs = [F.col(f"_b{pos[b.name]}").alias(f"t{i}") for i, b in enumerate(design.blocks)]
    outs += [F.col(f"_b{pos[b.weight]}").alias(f"w{i}") for i, b in enumerate(design.blocks) if b.weight]
    outs += [
        (F.col(f"_b{pos[a]}").cast("double") * F.col(f"_b{pos[c]}").cast("double")).alias(f"p{j}")
        for j, (a, c) in enumerate(design.products)
    ]
    return base.select(*keep_names, *outs)


def _one_hot_block(df: DataFrame, block: Block) -> Column:
    """k-1 slots with 1.0 at the row's index; the baseline, an unseen or a missing level sets none.

    The block is a window of ``width`` slots over constant zeros with a single
    1.0 after the first ``width`` of them; it starts the later the lower the index."""
    width = block.width
    row = F.concat(F.array_repeat(F.lit(0.0), width), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), width - 1))
    position = F.coalesce(_level_position(df, block.name, block.levels), F.lit(0))
    # Position 0 (unseen) and the baseline's both become index ``width``, outside the slots.
    index = (position + width) % (width + 1)
    return F.slice(row, F.lit(width + 1) - index, F.lit(width))


def feature_array(df: DataFrame, design: Design) -> Column:
    """Dense feature vector: one-hot blocks (k-1 slots, unseen or missing
    level all zero) then numerics and products, as array<double>."""
    parts = []
    for b in design.blocks:
        if b.kind == "categorical":
            if b.width == 0:
                continue
            parts.append(_one_hot_block(df, b))
        else:
            parts.append(F.array(F.col(b.name).cast("double")))
    for a, c in design.products:
        parts.append(F.array(term_value(df, design, a) * term_value(df, design, c)))
    if not parts:
        return F.array().cast("array<double>")
    return F.concat(*parts)


def one_hot_long(df: DataFrame, levels: DataFrame, columns: list[str], key: str = "order_no") -> DataFrame:
    """(key, column_name, slot) for every set slot (baseline rows set none);
    ``levels`` is the dictionary table of ``index_levels``."""
    slots = levels.where(~F.col("is_baseline")).select("column_name", "level", F.col("index").alias("slot"))
    coded = level_long(df, columns, extra=(F.col(key),), unknown=None).join(slots, ["column_name", "level"])
    return coded.select(key, "column_name", "slot")


def pairwise(terms: list[str]) -> tuple[tuple[str, str], ...]:
    """Every pair i < j in list order (no squares)."""
    return tuple(combinations(terms, 2))


def product_name(a: str, b: str) -> str:
    return f"{a}*{b}"


def log_label(df: DataFrame, label: str = "sale_price", name: str = "log_price") -> DataFrame:
    return df.withColumn(name, safe_ln(F.col(label)))
