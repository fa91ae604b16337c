"""Loading the sale tables and the column-role spec.

The ``attributes`` table declares, for every column of the sale feed, its
type, its role for modelling and for profiling, the label that stands for
"absent" and the structure (garage, basement) it describes.  It has one row
per column, so it is collected once into a small immutable ``Roles`` spec
that every job consults; no job hard-codes housing columns beyond the
constants the recipe itself names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES = "home_sales"
LISTINGS = "pending_sales"
CORRECTIONS = "sale_corrections"
ATTRIBUTES = "attributes"
LEVELS = "attribute_levels"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Attribute:
    name: str
    position: int
    value_type: str
    model_role: str
    profile_role: str
    absent_label: str | None
    structure: str | None
    size_column: str | None


@dataclass(frozen=True)
class Roles:
    """Column roles of the sale feed, in position order."""

    attributes: tuple[Attribute, ...]

    @cached_property
    def by_name(self) -> dict[str, Attribute]:
        return {a.name: a for a in self.attributes}

    def model(self, *roles: str) -> list[str]:
        return [a.name for a in self.attributes if a.model_role in roles]

    def profile(self, *roles: str) -> list[str]:
        return [a.name for a in self.attributes if a.profile_role in roles]

    @property
    def label(self) -> str:
        labels = self.model("label")
        return labels[0] if labels else "sale_price"

    @property
    def modelled(self) -> list[str]:
        return self.model("numeric", "categorical", "label")

    def structures(self) -> dict[str, tuple[str, list[str]]]:
        """structure -> (size column, descriptor columns), in position order."""
        out: dict[str, tuple[str, list[str]]] = {}
        for a in self.attributes:
            if a.structure:
                size, cols = out.get(a.structure, (None, []))
                out[a.structure] = (size or a.size_column, cols + [a.name])
        return out

    def absent_labels(self, structural: bool | None = None) -> dict[str, str]:
        """column -> absent label; ``structural`` filters by having a structure."""
        return {
            a.name: a.absent_label
            for a in self.attributes
            if a.absent_label is not None
            and (structural is None or bool(a.structure) == structural)
        }

    def value_type(self, name: str) -> str | None:
        a = self.by_name.get(name)
        return a.value_type if a else None


def load_roles(attributes: DataFrame) -> Roles:
    attrs = sorted(
        (
            Attribute(
                name=r["column_name"],
                position=int(r["position"]),
                value_type=r["value_type"],
                model_role=r["model_role"],
                profile_role=r["profile_role"],
                absent_label=r["absent_label"],
                structure=r["structure"],
                size_column=r["size_column"],
            )
            for r in attributes.collect()
        ),
        key=lambda a: a.position,
    )
    return Roles(tuple(attrs))


def read_roles(spark: SparkSession, data_dir: str) -> Roles:
    """Roles of the columns that the sale feed has; other rows of the spec are left out."""
    columns = read_table(spark, data_dir, SALES).columns
    return load_roles(read_table(spark, data_dir, ATTRIBUTES).where(F.col("column_name").isin(columns)))
