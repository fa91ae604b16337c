"""Forward selection of attributes, then of pairwise products, by holdout R^2.

Each search aggregates its moment matrices once (training and holdout
rows) and evaluates every candidate on the driver from them; the chosen
terms are refitted and kept as a coefficient table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import modeling as M
from hedonic.operators import selection as Sel
from hedonic.functions.columns import split_label
from hedonic.operators.features import Design, pairwise, product_name
from hedonic.operators.formula import formula_model
from hedonic.operators.moments import Moments, moment_matrices
from hedonic.plans.context import SaleData, workspace
from hedonic.plans.model_jobs import fit_metrics
from hedonic.sources import csv_io

STEP_SCHEMA = "step int, term string, r2_before double, r2_after double"


def _candidates(d: SaleData) -> list[str]:
    """Modelled numeric and categorical attributes in position order."""
    return d.roles.model("numeric", "categorical")


def _moments(d: SaleData, design: Design) -> tuple[Moments, Moments]:
    m = moment_matrices(d.frame, design, d.roles.label, "split")
    empty = Moments.empty(design.width)
    return m.get("train", empty), m.get("holdout", empty)


class AttributeSearch:
    """The attribute search over one data folder."""

    def __init__(self, d: SaleData):
        self.data = d
        self.candidates = _candidates(d)
        slots = Sel.term_slots(d.summed_design, self.candidates)
        self.train, self.holdout = (d.moments[split].subset(slots) for split in ("train", "holdout"))
        self.design = d.design_for(self.candidates)

    def run(self):
        trace, chosen = Sel.forward_select(self.train, self.holdout, self.design, self.candidates)
        self.model_terms = chosen
        self.model_fit = Sel.holdout_r2(self.train, self.holdout, self.design, chosen)[1]
        return trace, chosen

    def model(self) -> PipelineModel:
        """The model the search ended with, to be applied to clean, unencoded rows."""
        return formula_model(self.data.design_for(self.model_terms), self.model_fit, self.data.roles.absent_labels())

    def model_metrics(self) -> dict:
        """Training and holdout fit of the model the search ended with."""
        slots = Sel.term_slots(self.design, self.model_terms)
        return fit_metrics(self.train.subset(slots), self.holdout.subset(slots), self.model_fit)


class ProductSearch:
    """The search over pairwise products of the attributes an attribute search chose."""

    def __init__(self, attributes: AttributeSearch):
        self.data = d = attributes.data
        trace, self.chosen = attributes.run()
        start = trace[-1].r2_after if trace else Sel.holdout_r2(attributes.train, attributes.holdout, attributes.design, [])[0]
        self.products = pairwise(self.chosen)
        design = d.design_for(self.chosen, self.products)
        train, holdout = _moments(d, design)
        names = [product_name(a, b) for a, b in self.products]
        self.steps, self.terms = Sel.forward_select(train, holdout, design, names, base=self.chosen, start=start)
        self.fit = Sel.holdout_r2(train, holdout, design, self.terms)[1]

    def model(self) -> PipelineModel:
        """The attributes' model with the chosen products."""
        products = {product_name(a, b): (a, b) for a, b in self.products}
        design = self.data.design_for(self.chosen, [products[t] for t in self.terms[len(self.chosen) :]])
        return formula_model(design, self.fit, self.data.roles.absent_labels())


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R^2 of the intercept-only model plus each attribute, and the winner."""
    s = AttributeSearch(SaleData(spark, data_dir))
    rows = Sel.score_round(s.train, s.holdout, s.design, [], s.candidates)
    return spark.createDataFrame(rows, "term string, r2_holdout double, is_best boolean")


def forward_select(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Greedy attribute selection from the intercept-only model.  The refit of the
    selected terms is kept in the new folder ``model_dir``: the model, and its
    coefficient table."""
    s = AttributeSearch(SaleData(spark, data_dir))
    trace, chosen = s.run()
    path = model_dir or workspace(spark, "forward_select")
    s.model().write().save(f"{path}/model")
    csv_io.write_run(M.coefficient_table(spark, s.data.design_for(chosen), s.model_fit), path, "selected")
    return spark.createDataFrame([(t.step, t.term, t.r2_before, t.r2_after) for t in trace], STEP_SCHEMA)


def forward_select_products(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Greedy selection over pairwise products of the selected attributes,
    starting from the attribute model; the model it ends with is kept in the
    new folder ``model_dir``."""
    search = ProductSearch(AttributeSearch(SaleData(spark, data_dir)))
    search.model().write().save((model_dir or workspace(spark, "forward_select_products")) + "/model")
    return spark.createDataFrame([(t.step, t.term, t.r2_before, t.r2_after) for t in search.steps], STEP_SCHEMA)


def selected_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the refitted attribute model."""
    s = AttributeSearch(SaleData(spark, data_dir))
    s.run()
    design = s.data.design_for(s.model_terms)
    return M.coefficient_table(spark, design, s.model_fit)


def selection_trace_with_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of the attribute search with the training sales behind each level
    of the added term, to spot terms carried by a handful of sales."""
    s = AttributeSearch(SaleData(spark, data_dir))
    trace, chosen = s.run()
    blocks = {t: s.design.block(t) for t in chosen}
    numeric = [t for t in chosen if blocks[t].kind == "numeric"]
    train = s.data.frame.where(F.col("split") == "train")
    used = train.agg(*[F.count_if(F.col(t) != 0).alias(t) for t in numeric]).first() if numeric else None
    offsets = s.design.offsets()
    rows = []
    for t in trace:
        block = blocks[t.term]
        if block.kind == "numeric":
            support = [("", used[t.term], False)]
        else:
            start, width = offsets[t.term]
            # The first row of the moments holds column sums: the rows of each one-hot slot.
            counts = [int(round(c)) for c in s.train.gram[0, 1 + start : 1 + start + width]]
            support = [(lv, n, False) for lv, n in zip(block.levels, counts)]
            support.append((block.levels[-1], int(round(s.train.n)) - sum(counts), True))
        rows += [(t.step, t.term, *level, t.r2_before, t.r2_after) for level in support]
    return spark.createDataFrame(
        rows, "step int, term string, level string, n_train bigint, is_baseline boolean, r2_before double, r2_after double"
    )


def selected_model_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the model the attribute search ends with, encoders included, to the
    new folder ``model_dir``; returns the clean rows scored by the reloaded model."""
    s = AttributeSearch(SaleData(spark, data_dir))
    s.run()
    path = model_dir or workspace(spark, "models") + "/selected"
    # Saving fails when the folder exists.
    s.model().write().save(path)
    return PipelineModel.load(path).transform(s.data.clean).select(
        "order_no", split_label(F.col("order_no")).alias("split"), "prediction"
    )
