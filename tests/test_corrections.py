"""The correction merge on hand-built rows, odd cases included."""

import datetime as dt

from hedonic.operators import records as R
from hedonic.sources.tables import load_roles

T = dt.datetime


def _tables(spark):
    attributes = spark.createDataFrame(
        [
            ("order_no", 1, "bigint", "dropped", "dropped", None, None, None),
            ("garage_type", 2, "string", "categorical", "categorical", "No Garage", "garage", "garage_area"),
            ("garage_area", 3, "int", "numeric", "numeric", None, None, None),
            ("sale_price", 4, "bigint", "label", "label", None, None, None),
            ("recorded_at", 5, "timestamp", "meta", "meta", None, None, None),
        ],
        "column_name string, position int, value_type string, model_role string, profile_role string, "
        "absent_label string, structure string, size_column string",
    )
    sales = spark.createDataFrame(
        [
            (1, "Attchd", 400, 100000, T(2020, 1, 1)),
            (1, "Detchd", 410, 101000, T(2020, 3, 1)),  # the later delivery is current
            (2, None, 0, 90000, T(2021, 1, 1)),
        ],
        "order_no bigint, garage_type string, garage_area int, sale_price bigint, recorded_at timestamp",
    )
    # made-up correction messages for the test
    corrections = spark.createDataFrame(
        [
            (10, 1, "sale_price", "120,500", T(2022, 1, 1)),
            (11, 1, " Sale Price ", "130000", T(2022, 1, 1)),  # tie on time: greater id wins
            (11, 1, " Sale Price ", "130000", T(2022, 1, 1)),  # a re-sent message
            (12, 1, "garage_type", "NA", T(2019, 1, 1)),  # older than the delivery, still applies
            (13, 2, "garage_area", "n/a", T(2022, 1, 1)),  # does not parse
            (14, 2, "roof_colour", "red", T(2022, 1, 1)),  # no such column
            (15, 3, "sale_price", "1", T(2022, 1, 1)),  # no such sale
            (16, 2, "garage_area", " 1,204 ", T(2022, 2, 1)),
            (17, 2, "GARAGE_TYPE", " Basment", T(2022, 2, 1)),  # text is taken as delivered
            (18, 1, "order_no", "5", T(2022, 2, 1)),  # keys cannot be corrected
        ],
        "correction_id bigint, order_no bigint, column_name string, new_value string, corrected_at timestamp",
    )
    return attributes, sales, corrections


def test_winning_corrections_and_rejects(spark):
    attributes, sales, corrections = _tables(spark)
    roles = load_roles(attributes)
    corrected, rejects = R.correct_sales(sales, corrections, attributes, roles)
    rows = {r.order_no: r for r in corrected.collect()}
    assert rows[1].sale_price == 130000
    assert rows[1].garage_type is None
    assert rows[1].garage_area == 410
    assert rows[1].n_corrections == 3
    assert rows[2].garage_area == 1204
    assert rows[2].garage_type == " Basment"
    assert rows[2].n_corrections == 2
    reasons = {r.correction_id: r.reason for r in rejects.collect()}
    assert reasons == {13: "bad_value", 14: "unknown_column", 15: "unknown_sale", 18: "unknown_column"}


def test_applying_twice_changes_nothing(spark):
    attributes, sales, corrections = _tables(spark)
    roles = load_roles(attributes)
    once, _ = R.correct_sales(sales, corrections, attributes, roles)
    twice, _ = R.correct_sales(sales, corrections.unionByName(corrections), attributes, roles)
    assert sorted(once.collect()) == sorted(twice.collect())
