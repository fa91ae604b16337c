"""Jobs that set sales beside each other or beside listings: comparable
sales, changes between deliveries, and drift of the listings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import MISSING_TOKENS, UNKNOWN_LEVEL, level_text
from hedonic.operators.profiling import spread_quantiles
from hedonic.plans.context import SaleData, materialize
from hedonic.sources import tables as T

#: Comparable sales shown for a listing.
COMPARABLES = 5

_PLACE = ("place", "quality")
_COMPARABLE = "place string, quality int, month int, area long, rank int, order_no long, area_difference long, sale_price long"


def _market(df: DataFrame, *columns: str) -> DataFrame:
    """Place, quality, month and area of sales or listings that have them all."""
    return df.select(
        F.regexp_replace(F.lower("neighborhood"), r"^\s+|\s+$", "").alias("place"),
        F.col("overall_qual").cast("int").alias("quality"),
        (F.col("yr_sold") * 12 + F.col("mo_sold")).cast("int").alias("month"),
        F.col("gr_liv_area").cast("long").alias("area"),
        *columns,
    ).dropna(subset=["place", "quality", "month", "area"])


def _nearest(sales: pd.DataFrame, wanted: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    """For each wanted (month, area) of one place and quality the ``count`` nearest earlier sales."""
    sales = sales.sort_values("month", kind="stable")
    months = sales["month"].to_numpy()
    upward = downward = sales.iloc[:0]
    seen = 0
    for month, asked in wanted.groupby("month"):
        earlier = int(np.searchsorted(months, month))
        if earlier > seen:
            # Sales of one area differ in nothing but their number: the first few serve every later month.
            known = pd.concat([upward, sales.iloc[seen:earlier]]).sort_values(["area", "order_no"])
            upward = known.groupby("area").head(count)
            downward = upward.sort_values(["area", "order_no"], ascending=[False, True])
            seen = earlier
        areas = asked["area"].to_numpy()
        found = []
        for side, first in (
            (upward, np.searchsorted(upward["area"].to_numpy(), areas)),
            (downward, np.searchsorted(-downward["area"].to_numpy(), -areas, side="right")),
        ):
            at = first[:, None] + np.arange(count)
            row, step = np.nonzero(at < len(side))
            near = side.iloc[at[row, step]][["order_no", "sale_price", "area"]].reset_index(drop=True)
            near["area_difference"] = near["area"] - areas[row]
            near["area"] = areas[row]
            found.append(near)
        near = pd.concat(found)
        near = near.assign(gap=near["area_difference"].abs()).sort_values(["area", "gap", "order_no"])
        near["rank"] = near.groupby("area").cumcount() + 1
        yield near[near["rank"] <= count].assign(month=month)


def comparable(sales: DataFrame, listings: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """The ``count`` sales nearest in living area to each listing, among those of
    the same neighborhood and quality sold in an earlier month.

    ``sales`` holds one row per sale.  Listings of equal place, quality, month
    and area share one search, and so do all but the first ``count`` sales of
    such a cell: what one task compares is bounded by the months and areas of a
    place, however many sales it has."""
    cell = Window.partitionBy(*_PLACE, "month", "area").orderBy("order_no")
    known = _market(sales.where(F.col("sale_price") > 0), "order_no", "sale_price")
    known = known.withColumn("_n", F.row_number().over(cell)).where(F.col("_n") <= count).drop("_n")
    asked = _market(listings, "listing_id")
    cells = asked.select(*_PLACE, "month", "area").distinct()

    def search(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["place", "quality", "month", "area", "rank", "order_no", "area_difference", "sale_price"]
        parts = [p for p in _nearest(left, right, count) if len(p)] if len(left) and len(right) else []
        if not parts:
            return pd.DataFrame(columns=columns)
        return pd.concat(parts).assign(place=key[0], quality=key[1])[columns]

    nearest = known.groupBy(*_PLACE).cogroup(cells.groupBy(*_PLACE)).applyInPandas(search, _COMPARABLE)
    return asked.join(nearest, [*_PLACE, "month", "area"]).select(
        "listing_id", "rank", "order_no", "area_difference", "sale_price"
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar earlier sales of each listing, as evidence for its price."""
    d = SaleData(spark, data_dir)
    return comparable(d.current, d.table(T.LISTINGS))


def changes(deliveries: DataFrame) -> DataFrame:
    """Cells that differ between a delivery and the one before it of the same sale.

    All spellings of a missing value are equal.  Copies of a delivery follow
    each other and differ in nothing, so they need no step of their own."""
    columns = [c for c in deliveries.columns if c not in ("order_no", "recorded_at")]
    values = F.struct(*[level_text(deliveries, c, None).alias(c) for c in columns])
    before = F.lag("values").over(Window.partitionBy("order_no").orderBy("recorded_at"))
    pairs = deliveries.select("order_no", "recorded_at", values.alias("values")).withColumn("before", before)
    cells = [
        F.when(
            ~F.col(f"before.{c}").eqNullSafe(F.col(f"values.{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"before.{c}").alias("old_value"),
                F.col(f"values.{c}").alias("new_value"),
            ),
        )
        for c in columns
    ]
    changed = pairs.where(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("values")))
    return (
        changed.select("order_no", "recorded_at", F.explode(F.array_compact(F.array(*cells))).alias("_c"))
        .select("order_no", "recorded_at", "_c.*")
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each time a sale was delivered again, cell by cell."""
    return changes(SaleData(spark, data_dir).sales)


def drift(sales: DataFrame, listings: DataFrame, roles: T.Roles) -> DataFrame:
    """How far each modelled column of ``listings`` is from that of ``sales``.

    Both sides are counted per distinct value first; what follows works on
    one row per value of a column."""
    numeric, coded = roles.model("numeric"), roles.model("categorical")

    def values(df: DataFrame, side: int) -> DataFrame:
        cells = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("numeric" if c in numeric else "categorical").alias("role"),
                (F.lit(None) if c in numeric else level_text(df, c, None)).cast("string").alias("level"),
                (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("value"),
            )
            for c in numeric + coded
        ]
        long = df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
        return long.withColumn("sold", F.lit(1 - side)).withColumn("listed", F.lit(side))

    keys = ["column_name", "role", "level", "value"]
    counts = values(sales, 0).unionByName(values(listings, 1)).groupBy(*keys).agg(
        F.sum("sold").alias("sold"), F.sum("listed").alias("listed")
    )
    absent = F.col("level").isNull() & F.col("value").isNull()
    column = Window.partitionBy("column_name")
    upto = column.orderBy(F.col("value").asc_nulls_last(), "level").rowsBetween(Window.unboundedPreceding, 0)
    for side in ("sold", "listed"):
        present = F.when(~absent, F.col(side)).otherwise(0)
        counts = counts.withColumns({
            f"{side}_rows": F.sum(side).over(column),
            f"{side}_present": F.sum(present).over(column),
            f"{side}_upto": F.sum(present).over(upto),
        })

    def share(part: str, whole: str):
        return F.try_divide(F.col(part), F.col(whole))

    by_level = F.sum(F.abs(share("sold", "sold_rows") - share("listed", "listed_rows"))) / 2
    by_value = F.max(F.abs(share("sold_upto", "sold_present") - share("listed_upto", "listed_present")))
    is_numeric = F.col("role") == "numeric"

    def missing_share(side: str):
        return F.try_divide(F.sum(F.when(absent, F.col(side)).otherwise(0)), F.max(f"{side}_rows"))

    new = F.count_if(~absent & (F.col("sold") == 0) & (F.col("listed") > 0))
    return counts.groupBy("column_name", "role").agg(
        F.when(is_numeric, by_value).otherwise(by_level).alias("distance"),
        missing_share("sold").alias("missing_share_sales"),
        missing_share("listed").alias("missing_share_listings"),
        F.when(~is_numeric, new).alias("n_new_levels"),
    )


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the listings to be priced differ from the sales, column by column."""
    d = SaleData(spark, data_dir)
    return drift(d.current, d.table(T.LISTINGS), d.roles)


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, listings and median prices per neighborhood and quarter, those of all
    together as ``ALL``, and the change of the median on the year before."""
    d = SaleData(spark, data_dir)
    name = F.regexp_replace(F.lower("neighborhood"), r"^\s+|\s+$", "")
    name = F.when(F.coalesce(F.col("neighborhood"), F.lit("")).isin(*MISSING_TOKENS), UNKNOWN_LEVEL).otherwise(name)

    def in_quarters(df: DataFrame, *columns: Column) -> DataFrame:
        places = F.explode(F.array(name, F.lit("ALL"))).alias("neighborhood")
        return df.where(F.col("mo_sold").between(1, 12)).select(places, "yr_sold", F.ceil(F.col("mo_sold") / 3).cast("int").alias("quarter"), *columns)

    area, price = F.col("gr_liv_area"), F.col("sale_price")
    values = F.create_map(F.lit("price"), price.cast("double"), F.lit("per_sf"), F.when(area > 0, price / area))
    keys = ["neighborhood", "yr_sold", "quarter"]
    sales = materialize(in_quarters(d.current.where(price > 0), values.alias("values")), "quarter_sales")
    counts = in_quarters(d.table(T.LISTINGS)).groupBy(*keys).agg(F.count("*").alias("n_listings"))
    counts = sales.groupBy(*keys).agg(F.count("*").alias("n_sales")).join(counts, keys, "full")
    medians = spread_quantiles(sales.select(*keys, F.explode("values").alias("measure", "value")), [*keys, "measure"], [0.5])
    middle = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("quantiles")[0]))
    medians = medians.groupBy(*keys).agg(middle("price").alias("median_price"), middle("per_sf").alias("median_price_per_sf"))
    report = materialize(counts.join(medians, keys, "left"), "quarters")
    before = report.select("neighborhood", (F.col("yr_sold") + 1).alias("yr_sold"), "quarter", F.col("median_price").alias("before"))
    return report.join(before, keys, "left").select(
        *keys, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_sales", "n_listings")],
        "median_price", "median_price_per_sf", (F.col("median_price") / F.col("before") - 1).alias("yearly_change"),
    )
