"""Jobs that audit the delivered sale records before any repair.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the sale
tables as Parquet, and returns a DataFrame.  The SQL constants state the
same results over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import quality as Q
from hedonic.operators.records import late_records, latest_records
from hedonic.plans.context import SaleData
from hedonic.sources import tables as T

# Latest delivery per sale, shared by the SQL statements below.
CURRENT_SALES_SQL = """
current_sales AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY recorded_at DESC) AS _rn
    FROM home_sales) WHERE _rn = 1)
"""


def latest_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each sale with its number of deliveries."""
    return latest_records(SaleData(spark, data_dir).sales, count_column="n_deliveries").withColumn(
        "n_deliveries", F.col("n_deliveries").cast("long")
    )


LATEST_SALE_RECORDS_SQL = """
SELECT order_no, pid, recorded_at, sale_price, garage_type, total_bsmt_sf, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY recorded_at DESC) AS _rn,
         count(*) OVER (PARTITION BY order_no) AS n_deliveries
  FROM home_sales) WHERE _rn = 1
"""


def late_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries more than 92 days after the start of their sale month, or before it."""
    return late_records(SaleData(spark, data_dir).sales)


LATE_SALE_RECORDS_SQL = """
SELECT DISTINCT order_no, recorded_at, yr_sold, mo_sold, delay_days,
       CASE WHEN delay_days < 0 THEN 'early' ELSE 'late' END AS status
FROM (
  SELECT order_no, recorded_at, yr_sold, mo_sold,
         CAST(floor((epoch_us(recorded_at) - epoch_us(make_timestamp(yr_sold, mo_sold, 1, 0, 0, 0))) / 86400000000.0) AS BIGINT) AS delay_days
  FROM home_sales WHERE mo_sold BETWEEN 1 AND 12)
WHERE delay_days > 92 OR delay_days < 0
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column over every delivered row, columns with any."""
    return Q.null_profile(SaleData(spark, data_dir).sales).select("column_name", "n_missing", "share")


def audit_absent_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per structure descriptor: sales whose structure size is 0 and how many still carry it."""
    d = SaleData(spark, data_dir)
    return Q.audit_absent_is_null(d.current, d.roles)


AUDIT_ABSENT_IS_NULL_SQL = (
    "WITH "
    + CURRENT_SALES_SQL
    + """,
descriptors AS (SELECT column_name, structure, size_column FROM attributes WHERE structure IS NOT NULL),
long AS (
  SELECT d.structure, d.column_name,
         CASE d.size_column WHEN 'garage_area' THEN c.garage_area ELSE c.total_bsmt_sf END AS size,
         CASE d.column_name
           WHEN 'garage_type' THEN c.garage_type WHEN 'garage_finish' THEN c.garage_finish
           WHEN 'garage_qual' THEN c.garage_qual WHEN 'garage_cond' THEN c.garage_cond
           WHEN 'bsmt_qual' THEN c.bsmt_qual WHEN 'bsmt_cond' THEN c.bsmt_cond
           WHEN 'bsmt_exposure' THEN c.bsmt_exposure WHEN 'bsmtfin_type_1' THEN c.bsmtfin_type_1
           WHEN 'bsmtfin_type_2' THEN c.bsmtfin_type_2 END AS v
  FROM current_sales c CROSS JOIN descriptors d)
SELECT structure, column_name,
       CAST(count(*) FILTER (WHERE size = 0) AS BIGINT) AS n_absent,
       CAST(count(*) FILTER (WHERE size = 0 AND v IS NOT NULL AND v NOT IN ('NA', '')) AS BIGINT) AS n_present_when_absent
FROM long GROUP BY structure, column_name
"""
)


def audit_null_is_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per structure descriptor: rows missing it and the largest size among them."""
    d = SaleData(spark, data_dir)
    return Q.audit_null_is_absent(d.current, d.roles)


AUDIT_NULL_IS_ABSENT_SQL = AUDIT_ABSENT_IS_NULL_SQL.split("SELECT structure, column_name,\n       CAST(count(*) FILTER (WHERE size = 0)")[0] + """SELECT structure, column_name,
       CAST(count(*) FILTER (WHERE v IS NULL OR v IN ('NA', '')) AS BIGINT) AS n_missing,
       CAST(max(size) FILTER (WHERE v IS NULL OR v IN ('NA', '')) AS BIGINT) AS max_size_when_missing,
       CAST(count(*) FILTER (WHERE (v IS NULL OR v IN ('NA', '')) AND size > 0) AS BIGINT) AS n_missing_with_size
FROM long GROUP BY structure, column_name
"""


def structural_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with a garage or basement that lack one of its descriptors."""
    d = SaleData(spark, data_dir)
    return Q.structural_violations(d.current, d.roles)


STRUCTURAL_VIOLATIONS_SQL = (
    "WITH "
    + CURRENT_SALES_SQL
    + """,
flags AS (
  SELECT order_no, CAST(garage_area AS BIGINT) AS g_size, CAST(total_bsmt_sf AS BIGINT) AS b_size,
    CAST((garage_type IS NULL OR garage_type IN ('NA','')) AS INT) + CAST((garage_finish IS NULL OR garage_finish IN ('NA','')) AS INT)
    + CAST((garage_qual IS NULL OR garage_qual IN ('NA','')) AS INT) + CAST((garage_cond IS NULL OR garage_cond IN ('NA','')) AS INT) AS g_missing,
    CAST((bsmt_qual IS NULL OR bsmt_qual IN ('NA','')) AS INT) + CAST((bsmt_cond IS NULL OR bsmt_cond IN ('NA','')) AS INT)
    + CAST((bsmt_exposure IS NULL OR bsmt_exposure IN ('NA','')) AS INT) + CAST((bsmtfin_type_1 IS NULL OR bsmtfin_type_1 IN ('NA','')) AS INT)
    + CAST((bsmtfin_type_2 IS NULL OR bsmtfin_type_2 IN ('NA','')) AS INT) AS b_missing
  FROM current_sales)
SELECT order_no, 'garage' AS structure, g_size AS size, g_missing AS n_missing FROM flags WHERE g_size > 0 AND g_missing > 0
UNION ALL
SELECT order_no, 'basement' AS structure, b_size AS size, b_missing AS n_missing FROM flags WHERE b_size > 0 AND b_missing > 0
"""
)


def sum_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: whether the basement parts add up to the total on every current sale."""
    return Q.sum_identity_check(SaleData(spark, data_dir).current)


SUM_IDENTITY_CHECK_SQL = (
    "WITH "
    + CURRENT_SALES_SQL
    + """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(CAST(bsmtfin_sf_1 AS BIGINT) + bsmtfin_sf_2 + bsmt_unf_sf = total_bsmt_sf, false)) AS BIGINT) AS n_violations,
       count(*) FILTER (WHERE NOT coalesce(CAST(bsmtfin_sf_1 AS BIGINT) + bsmtfin_sf_2 + bsmt_unf_sf = total_bsmt_sf, false)) = 0 AS holds
FROM current_sales
"""
)


def sum_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales whose basement parts do not add up to the total."""
    return Q.sum_identity_violations(SaleData(spark, data_dir).current)


SUM_IDENTITY_VIOLATIONS_SQL = (
    "WITH "
    + CURRENT_SALES_SQL
    + """
SELECT order_no, bsmtfin_sf_1, bsmtfin_sf_2, bsmt_unf_sf, total_bsmt_sf,
       CAST(bsmtfin_sf_1 AS BIGINT) + bsmtfin_sf_2 + bsmt_unf_sf - total_bsmt_sf AS difference
FROM current_sales
WHERE NOT coalesce(CAST(bsmtfin_sf_1 AS BIGINT) + bsmtfin_sf_2 + bsmt_unf_sf = total_bsmt_sf, false)
"""
)


def validate_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values that are not in the level dictionary, with counts."""
    d = SaleData(spark, data_dir)
    return Q.validate_levels(d.sales, d.table(T.LEVELS))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored columns and types of the sale file against the declared roles."""
    d = SaleData(spark, data_dir)
    return Q.schema_check(d.sales.schema, d.attributes)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of every stored sale column, in file order."""
    d = SaleData(spark, data_dir)
    return Q.column_roles(d.sales.schema, d.attributes)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored columns of each sale table."""
    d = SaleData(spark, data_dir)
    names = [T.SALES, T.LISTINGS, T.CORRECTIONS, T.ATTRIBUTES, T.LEVELS]
    return Q.table_shape({n: d.table(n) for n in names})


TABLE_SHAPE_SQL = """
SELECT 'home_sales' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       (SELECT CAST(count(*) AS INT) FROM (DESCRIBE home_sales)) AS n_columns FROM home_sales
UNION ALL SELECT 'pending_sales', CAST(count(*) AS BIGINT), (SELECT CAST(count(*) AS INT) FROM (DESCRIBE pending_sales)) FROM pending_sales
UNION ALL SELECT 'sale_corrections', CAST(count(*) AS BIGINT), (SELECT CAST(count(*) AS INT) FROM (DESCRIBE sale_corrections)) FROM sale_corrections
UNION ALL SELECT 'attributes', CAST(count(*) AS BIGINT), (SELECT CAST(count(*) AS INT) FROM (DESCRIBE attributes)) FROM attributes
UNION ALL SELECT 'attribute_levels', CAST(count(*) AS BIGINT), (SELECT CAST(count(*) AS INT) FROM (DESCRIBE attribute_levels)) FROM attribute_levels
"""
