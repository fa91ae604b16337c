"""DuckDB statements of profiling and rule results, used as test oracles.

Each reads the raw tables registered under their names; the current
records are the latest delivery per order_no.
"""

from hedonic.plans.quality_jobs import CURRENT_SALES_SQL

# Profiling categoricals of the current records as text, missing as UNKNOWN.
_PROFILE_LEVELS = """UNPIVOT (SELECT CASE WHEN ms_subclass IS NULL OR CAST(ms_subclass AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(ms_subclass AS VARCHAR) END AS ms_subclass, CASE WHEN ms_zoning IS NULL OR CAST(ms_zoning AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(ms_zoning AS VARCHAR) END AS ms_zoning, CASE WHEN alley IS NULL OR CAST(alley AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(alley AS VARCHAR) END AS alley, CASE WHEN lot_shape IS NULL OR CAST(lot_shape AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(lot_shape AS VARCHAR) END AS lot_shape, CASE WHEN land_contour IS NULL OR CAST(land_contour AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(land_contour AS VARCHAR) END AS land_contour, CASE WHEN lot_config IS NULL OR CAST(lot_config AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(lot_config AS VARCHAR) END AS lot_config, CASE WHEN land_slope IS NULL OR CAST(land_slope AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(land_slope AS VARCHAR) END AS land_slope, CASE WHEN neighborhood IS NULL OR CAST(neighborhood AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(neighborhood AS VARCHAR) END AS neighborhood, CASE WHEN condition_1 IS NULL OR CAST(condition_1 AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(condition_1 AS VARCHAR) END AS condition_1, CASE WHEN bldg_type IS NULL OR CAST(bldg_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bldg_type AS VARCHAR) END AS bldg_type, CASE WHEN house_style IS NULL OR CAST(house_style AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(house_style AS VARCHAR) END AS house_style, CASE WHEN roof_style IS NULL OR CAST(roof_style AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(roof_style AS VARCHAR) END AS roof_style, CASE WHEN exterior_1st IS NULL OR CAST(exterior_1st AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exterior_1st AS VARCHAR) END AS exterior_1st, CASE WHEN exterior_2nd IS NULL OR CAST(exterior_2nd AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exterior_2nd AS VARCHAR) END AS exterior_2nd, CASE WHEN mas_vnr_type IS NULL OR CAST(mas_vnr_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(mas_vnr_type AS VARCHAR) END AS mas_vnr_type, CASE WHEN exter_qual IS NULL OR CAST(exter_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exter_qual AS VARCHAR) END AS exter_qual, CASE WHEN exter_cond IS NULL OR CAST(exter_cond AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exter_cond AS VARCHAR) END AS exter_cond, CASE WHEN foundation IS NULL OR CAST(foundation AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(foundation AS VARCHAR) END AS foundation, CASE WHEN bsmt_qual IS NULL OR CAST(bsmt_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmt_qual AS VARCHAR) END AS bsmt_qual, CASE WHEN bsmt_cond IS NULL OR CAST(bsmt_cond AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmt_cond AS VARCHAR) END AS bsmt_cond, CASE WHEN bsmt_exposure IS NULL OR CAST(bsmt_exposure AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmt_exposure AS VARCHAR) END AS bsmt_exposure, CASE WHEN bsmtfin_type_1 IS NULL OR CAST(bsmtfin_type_1 AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmtfin_type_1 AS VARCHAR) END AS bsmtfin_type_1, CASE WHEN bsmtfin_type_2 IS NULL OR CAST(bsmtfin_type_2 AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmtfin_type_2 AS VARCHAR) END AS bsmtfin_type_2, CASE WHEN heating_qc IS NULL OR CAST(heating_qc AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(heating_qc AS VARCHAR) END AS heating_qc, CASE WHEN central_air IS NULL OR CAST(central_air AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(central_air AS VARCHAR) END AS central_air, CASE WHEN electrical IS NULL OR CAST(electrical AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(electrical AS VARCHAR) END AS electrical, CASE WHEN kitchen_qual IS NULL OR CAST(kitchen_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(kitchen_qual AS VARCHAR) END AS kitchen_qual, CASE WHEN functional IS NULL OR CAST(functional AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(functional AS VARCHAR) END AS functional, CASE WHEN fireplace_qu IS NULL OR CAST(fireplace_qu AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(fireplace_qu AS VARCHAR) END AS fireplace_qu, CASE WHEN garage_type IS NULL OR CAST(garage_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_type AS VARCHAR) END AS garage_type, CASE WHEN garage_finish IS NULL OR CAST(garage_finish AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_finish AS VARCHAR) END AS garage_finish, CASE WHEN garage_qual IS NULL OR CAST(garage_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_qual AS VARCHAR) END AS garage_qual, CASE WHEN garage_cond IS NULL OR CAST(garage_cond AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_cond AS VARCHAR) END AS garage_cond, CASE WHEN paved_drive IS NULL OR CAST(paved_drive AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(paved_drive AS VARCHAR) END AS paved_drive, CASE WHEN fence IS NULL OR CAST(fence AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(fence AS VARCHAR) END AS fence, CASE WHEN misc_feature IS NULL OR CAST(misc_feature AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(misc_feature AS VARCHAR) END AS misc_feature, CASE WHEN sale_type IS NULL OR CAST(sale_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(sale_type AS VARCHAR) END AS sale_type, CASE WHEN sale_condition IS NULL OR CAST(sale_condition AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(sale_condition AS VARCHAR) END AS sale_condition FROM current_sales)
ON ms_subclass, ms_zoning, alley, lot_shape, land_contour, lot_config, land_slope, neighborhood, condition_1, bldg_type, house_style, roof_style, exterior_1st, exterior_2nd, mas_vnr_type, exter_qual, exter_cond, foundation, bsmt_qual, bsmt_cond, bsmt_exposure, bsmtfin_type_1, bsmtfin_type_2, heating_qc, central_air, electrical, kitchen_qual, functional, fireplace_qu, garage_type, garage_finish, garage_qual, garage_cond, paved_drive, fence, misc_feature, sale_type, sale_condition INTO NAME column_name VALUE level"""

# Profiling numerics and the price of the current records, nulls kept.
_NUMERIC_VALUES = """SELECT * FROM (SELECT order_no, CAST(lot_area AS DOUBLE) AS lot_area, CAST(overall_qual AS DOUBLE) AS overall_qual, CAST(overall_cond AS DOUBLE) AS overall_cond, CAST(year_built AS DOUBLE) AS year_built, CAST(year_remod_add AS DOUBLE) AS year_remod_add, CAST(mas_vnr_area AS DOUBLE) AS mas_vnr_area, CAST(bsmtfin_sf_1 AS DOUBLE) AS bsmtfin_sf_1, CAST(bsmtfin_sf_2 AS DOUBLE) AS bsmtfin_sf_2, CAST(bsmt_unf_sf AS DOUBLE) AS bsmt_unf_sf, CAST(total_bsmt_sf AS DOUBLE) AS total_bsmt_sf, CAST(first_flr_sf AS DOUBLE) AS first_flr_sf, CAST(second_flr_sf AS DOUBLE) AS second_flr_sf, CAST(low_qual_fin_sf AS DOUBLE) AS low_qual_fin_sf, CAST(gr_liv_area AS DOUBLE) AS gr_liv_area, CAST(bsmt_full_bath AS DOUBLE) AS bsmt_full_bath, CAST(bsmt_half_bath AS DOUBLE) AS bsmt_half_bath, CAST(full_bath AS DOUBLE) AS full_bath, CAST(half_bath AS DOUBLE) AS half_bath, CAST(bedroom_abvgr AS DOUBLE) AS bedroom_abvgr, CAST(kitchen_abvgr AS DOUBLE) AS kitchen_abvgr, CAST(totrms_abvgrd AS DOUBLE) AS totrms_abvgrd, CAST(fireplaces AS DOUBLE) AS fireplaces, CAST(garage_cars AS DOUBLE) AS garage_cars, CAST(garage_area AS DOUBLE) AS garage_area, CAST(wood_deck_sf AS DOUBLE) AS wood_deck_sf, CAST(open_porch_sf AS DOUBLE) AS open_porch_sf, CAST(enclosed_porch AS DOUBLE) AS enclosed_porch, CAST(three_ssn_porch AS DOUBLE) AS three_ssn_porch, CAST(screen_porch AS DOUBLE) AS screen_porch, CAST(pool_area AS DOUBLE) AS pool_area, CAST(misc_val AS DOUBLE) AS misc_val, CAST(mo_sold AS DOUBLE) AS mo_sold, CAST(yr_sold AS DOUBLE) AS yr_sold, CAST(sale_price AS DOUBLE) AS sale_price FROM current_sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (lot_area, overall_qual, overall_cond, year_built, year_remod_add, mas_vnr_area, bsmtfin_sf_1, bsmtfin_sf_2, bsmt_unf_sf, total_bsmt_sf, first_flr_sf, second_flr_sf, low_qual_fin_sf, gr_liv_area, bsmt_full_bath, bsmt_half_bath, full_bath, half_bath, bedroom_abvgr, kitchen_abvgr, totrms_abvgrd, fireplaces, garage_cars, garage_area, wood_deck_sf, open_porch_sf, enclosed_porch, three_ssn_porch, screen_porch, pool_area, misc_val, mo_sold, yr_sold, sale_price))"""

LEVEL_FREQUENCIES_SQL = "WITH " + CURRENT_SALES_SQL + f"""
SELECT column_name, level, CAST(count(*) AS BIGINT) AS n FROM ({_PROFILE_LEVELS}) GROUP BY 1, 2
"""

QUARTILES_SQL = "WITH " + CURRENT_SALES_SQL + f"""
SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3
FROM ({_NUMERIC_VALUES}) GROUP BY 1
"""

SUBSET_AGGREGATES_SQL = "WITH " + CURRENT_SALES_SQL + f"""
SELECT column_name, CAST(count(value) FILTER (WHERE _in) AS BIGINT) AS n_present,
       CAST(coalesce(sum(CAST(value AS BIGINT)) FILTER (WHERE _in), 0) AS BIGINT) AS total,
       CAST(max(value) FILTER (WHERE _in) AS BIGINT) AS max_value
FROM (SELECT *, coalesce(order_no IN (SELECT order_no FROM current_sales WHERE total_bsmt_sf = 0), false) AS _in
      FROM ({_NUMERIC_VALUES}))
GROUP BY 1
"""

FEATURE_LABEL_POINTS_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT column_name, x, y, CAST(count(*) AS BIGINT) AS n
FROM (UNPIVOT (SELECT CAST(sale_price AS DOUBLE) AS y, CAST(lot_area AS DOUBLE) AS lot_area, CAST(overall_qual AS DOUBLE) AS overall_qual, CAST(overall_cond AS DOUBLE) AS overall_cond, CAST(year_built AS DOUBLE) AS year_built, CAST(year_remod_add AS DOUBLE) AS year_remod_add, CAST(mas_vnr_area AS DOUBLE) AS mas_vnr_area, CAST(bsmtfin_sf_1 AS DOUBLE) AS bsmtfin_sf_1, CAST(bsmtfin_sf_2 AS DOUBLE) AS bsmtfin_sf_2, CAST(bsmt_unf_sf AS DOUBLE) AS bsmt_unf_sf, CAST(total_bsmt_sf AS DOUBLE) AS total_bsmt_sf, CAST(first_flr_sf AS DOUBLE) AS first_flr_sf, CAST(second_flr_sf AS DOUBLE) AS second_flr_sf, CAST(low_qual_fin_sf AS DOUBLE) AS low_qual_fin_sf, CAST(gr_liv_area AS DOUBLE) AS gr_liv_area, CAST(bsmt_full_bath AS DOUBLE) AS bsmt_full_bath, CAST(bsmt_half_bath AS DOUBLE) AS bsmt_half_bath, CAST(full_bath AS DOUBLE) AS full_bath, CAST(half_bath AS DOUBLE) AS half_bath, CAST(bedroom_abvgr AS DOUBLE) AS bedroom_abvgr, CAST(kitchen_abvgr AS DOUBLE) AS kitchen_abvgr, CAST(totrms_abvgrd AS DOUBLE) AS totrms_abvgrd, CAST(fireplaces AS DOUBLE) AS fireplaces, CAST(garage_cars AS DOUBLE) AS garage_cars, CAST(garage_area AS DOUBLE) AS garage_area, CAST(wood_deck_sf AS DOUBLE) AS wood_deck_sf, CAST(open_porch_sf AS DOUBLE) AS open_porch_sf, CAST(enclosed_porch AS DOUBLE) AS enclosed_porch, CAST(three_ssn_porch AS DOUBLE) AS three_ssn_porch, CAST(screen_porch AS DOUBLE) AS screen_porch, CAST(pool_area AS DOUBLE) AS pool_area, CAST(misc_val AS DOUBLE) AS misc_val, CAST(mo_sold AS DOUBLE) AS mo_sold, CAST(yr_sold AS DOUBLE) AS yr_sold FROM current_sales)
      ON lot_area, overall_qual, overall_cond, year_built, year_remod_add, mas_vnr_area, bsmtfin_sf_1, bsmtfin_sf_2, bsmt_unf_sf, total_bsmt_sf, first_flr_sf, second_flr_sf, low_qual_fin_sf, gr_liv_area, bsmt_full_bath, bsmt_half_bath, full_bath, half_bath, bedroom_abvgr, kitchen_abvgr, totrms_abvgrd, fireplaces, garage_cars, garage_area, wood_deck_sf, open_porch_sf, enclosed_porch, three_ssn_porch, screen_porch, pool_area, misc_val, mo_sold, yr_sold INTO NAME column_name VALUE x)
WHERE y IS NOT NULL GROUP BY 1, 2, 3
"""

NULL_PROFILE_SQL = """
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, n_missing / n_rows AS share FROM (
  SELECT column_name, count(*) FILTER (WHERE v IS NULL OR v IN ('NA', '')) AS n_missing, count(*) AS n_rows
  FROM (SELECT * FROM (SELECT CAST(order_no AS VARCHAR) AS order_no, CAST(pid AS VARCHAR) AS pid, CAST(ms_subclass AS VARCHAR) AS ms_subclass, CAST(ms_zoning AS VARCHAR) AS ms_zoning, CAST(lot_frontage AS VARCHAR) AS lot_frontage, CAST(lot_area AS VARCHAR) AS lot_area, CAST(street AS VARCHAR) AS street, CAST(alley AS VARCHAR) AS alley, CAST(lot_shape AS VARCHAR) AS lot_shape, CAST(land_contour AS VARCHAR) AS land_contour, CAST(utilities AS VARCHAR) AS utilities, CAST(lot_config AS VARCHAR) AS lot_config, CAST(land_slope AS VARCHAR) AS land_slope, CAST(neighborhood AS VARCHAR) AS neighborhood, CAST(condition_1 AS VARCHAR) AS condition_1, CAST(condition_2 AS VARCHAR) AS condition_2, CAST(bldg_type AS VARCHAR) AS bldg_type, CAST(house_style AS VARCHAR) AS house_style, CAST(overall_qual AS VARCHAR) AS overall_qual, CAST(overall_cond AS VARCHAR) AS overall_cond, CAST(year_built AS VARCHAR) AS year_built, CAST(year_remod_add AS VARCHAR) AS year_remod_add, CAST(roof_style AS VARCHAR) AS roof_style, CAST(roof_matl AS VARCHAR) AS roof_matl, CAST(exterior_1st AS VARCHAR) AS exterior_1st, CAST(exterior_2nd AS VARCHAR) AS exterior_2nd, CAST(mas_vnr_type AS VARCHAR) AS mas_vnr_type, CAST(mas_vnr_area AS VARCHAR) AS mas_vnr_area, CAST(exter_qual AS VARCHAR) AS exter_qual, CAST(exter_cond AS VARCHAR) AS exter_cond, CAST(foundation AS VARCHAR) AS foundation, CAST(bsmt_qual AS VARCHAR) AS bsmt_qual, CAST(bsmt_cond AS VARCHAR) AS bsmt_cond, CAST(bsmt_exposure AS VARCHAR) AS bsmt_exposure, CAST(bsmtfin_type_1 AS VARCHAR) AS bsmtfin_type_1, CAST(bsmtfin_sf_1 AS VARCHAR) AS bsmtfin_sf_1, CAST(bsmtfin_type_2 AS VARCHAR) AS bsmtfin_type_2, CAST(bsmtfin_sf_2 AS VARCHAR) AS bsmtfin_sf_2, CAST(bsmt_unf_sf AS VARCHAR) AS bsmt_unf_sf, CAST(total_bsmt_sf AS VARCHAR) AS total_bsmt_sf, CAST(heating AS VARCHAR) AS heating, CAST(heating_qc AS VARCHAR) AS heating_qc, CAST(central_air AS VARCHAR) AS central_air, CAST(electrical AS VARCHAR) AS electrical, CAST(first_flr_sf AS VARCHAR) AS first_flr_sf, CAST(second_flr_sf AS VARCHAR) AS second_flr_sf, CAST(low_qual_fin_sf AS VARCHAR) AS low_qual_fin_sf, CAST(gr_liv_area AS VARCHAR) AS gr_liv_area, CAST(bsmt_full_bath AS VARCHAR) AS bsmt_full_bath, CAST(bsmt_half_bath AS VARCHAR) AS bsmt_half_bath, CAST(full_bath AS VARCHAR) AS full_bath, CAST(half_bath AS VARCHAR) AS half_bath, CAST(bedroom_abvgr AS VARCHAR) AS bedroom_abvgr, CAST(kitchen_abvgr AS VARCHAR) AS kitchen_abvgr, CAST(kitchen_qual AS VARCHAR) AS kitchen_qual, CAST(totrms_abvgrd AS VARCHAR) AS totrms_abvgrd, CAST(functional AS VARCHAR) AS functional, CAST(fireplaces AS VARCHAR) AS fireplaces, CAST(fireplace_qu AS VARCHAR) AS fireplace_qu, CAST(garage_type AS VARCHAR) AS garage_type, CAST(garage_yr_blt AS VARCHAR) AS garage_yr_blt, CAST(garage_finish AS VARCHAR) AS garage_finish, CAST(garage_cars AS VARCHAR) AS garage_cars, CAST(garage_area AS VARCHAR) AS garage_area, CAST(garage_qual AS VARCHAR) AS garage_qual, CAST(garage_cond AS VARCHAR) AS garage_cond, CAST(paved_drive AS VARCHAR) AS paved_drive, CAST(wood_deck_sf AS VARCHAR) AS wood_deck_sf, CAST(open_porch_sf AS VARCHAR) AS open_porch_sf, CAST(enclosed_porch AS VARCHAR) AS enclosed_porch, CAST(three_ssn_porch AS VARCHAR) AS three_ssn_porch, CAST(screen_porch AS VARCHAR) AS screen_porch, CAST(pool_area AS VARCHAR) AS pool_area, CAST(pool_qc AS VARCHAR) AS pool_qc, CAST(fence AS VARCHAR) AS fence, CAST(misc_feature AS VARCHAR) AS misc_feature, CAST(misc_val AS VARCHAR) AS misc_val, CAST(mo_sold AS VARCHAR) AS mo_sold, CAST(yr_sold AS VARCHAR) AS yr_sold, CAST(sale_type AS VARCHAR) AS sale_type, CAST(sale_condition AS VARCHAR) AS sale_condition, CAST(sale_price AS VARCHAR) AS sale_price, CAST(recorded_at AS VARCHAR) AS recorded_at FROM home_sales)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_no, pid, ms_subclass, ms_zoning, lot_frontage, lot_area, street, alley, lot_shape, land_contour, utilities, lot_config, land_slope, neighborhood, condition_1, condition_2, bldg_type, house_style, overall_qual, overall_cond, year_built, year_remod_add, roof_style, roof_matl, exterior_1st, exterior_2nd, mas_vnr_type, mas_vnr_area, exter_qual, exter_cond, foundation, bsmt_qual, bsmt_cond, bsmt_exposure, bsmtfin_type_1, bsmtfin_sf_1, bsmtfin_type_2, bsmtfin_sf_2, bsmt_unf_sf, total_bsmt_sf, heating, heating_qc, central_air, electrical, first_flr_sf, second_flr_sf, low_qual_fin_sf, gr_liv_area, bsmt_full_bath, bsmt_half_bath, full_bath, half_bath, bedroom_abvgr, kitchen_abvgr, kitchen_qual, totrms_abvgrd, functional, fireplaces, fireplace_qu, garage_type, garage_yr_blt, garage_finish, garage_cars, garage_area, garage_qual, garage_cond, paved_drive, wood_deck_sf, open_porch_sf, enclosed_porch, three_ssn_porch, screen_porch, pool_area, pool_qc, fence, misc_feature, misc_val, mo_sold, yr_sold, sale_type, sale_condition, sale_price, recorded_at)))
  GROUP BY 1)
WHERE n_missing > 0
"""

VALIDATE_LEVELS_SQL = """
WITH vals AS (
  SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows
  FROM (UNPIVOT (SELECT CAST(alley AS VARCHAR) AS alley, CAST(bldg_type AS VARCHAR) AS bldg_type, CAST(bsmt_cond AS VARCHAR) AS bsmt_cond, CAST(bsmt_exposure AS VARCHAR) AS bsmt_exposure, CAST(bsmt_qual AS VARCHAR) AS bsmt_qual, CAST(bsmtfin_type_1 AS VARCHAR) AS bsmtfin_type_1, CAST(bsmtfin_type_2 AS VARCHAR) AS bsmtfin_type_2, CAST(central_air AS VARCHAR) AS central_air, CAST(condition_1 AS VARCHAR) AS condition_1, CAST(condition_2 AS VARCHAR) AS condition_2, CAST(electrical AS VARCHAR) AS electrical, CAST(exter_cond AS VARCHAR) AS exter_cond, CAST(exter_qual AS VARCHAR) AS exter_qual, CAST(exterior_1st AS VARCHAR) AS exterior_1st, CAST(exterior_2nd AS VARCHAR) AS exterior_2nd, CAST(fence AS VARCHAR) AS fence, CAST(fireplace_qu AS VARCHAR) AS fireplace_qu, CAST(foundation AS VARCHAR) AS foundation, CAST(functional AS VARCHAR) AS functional, CAST(garage_cond AS VARCHAR) AS garage_cond, CAST(garage_finish AS VARCHAR) AS garage_finish, CAST(garage_qual AS VARCHAR) AS garage_qual, CAST(garage_type AS VARCHAR) AS garage_type, CAST(heating AS VARCHAR) AS heating, CAST(heating_qc AS VARCHAR) AS heating_qc, CAST(house_style AS VARCHAR) AS house_style, CAST(kitchen_qual AS VARCHAR) AS kitchen_qual, CAST(land_contour AS VARCHAR) AS land_contour, CAST(land_slope AS VARCHAR) AS land_slope, CAST(lot_config AS VARCHAR) AS lot_config, CAST(lot_shape AS VARCHAR) AS lot_shape, CAST(mas_vnr_type AS VARCHAR) AS mas_vnr_type, CAST(misc_feature AS VARCHAR) AS misc_feature, CAST(ms_subclass AS VARCHAR) AS ms_subclass, CAST(ms_zoning AS VARCHAR) AS ms_zoning, CAST(neighborhood AS VARCHAR) AS neighborhood, CAST(paved_drive AS VARCHAR) AS paved_drive, CAST(pool_qc AS VARCHAR) AS pool_qc, CAST(roof_matl AS VARCHAR) AS roof_matl, CAST(roof_style AS VARCHAR) AS roof_style, CAST(sale_condition AS VARCHAR) AS sale_condition, CAST(sale_type AS VARCHAR) AS sale_type, CAST(street AS VARCHAR) AS street, CAST(utilities AS VARCHAR) AS utilities FROM home_sales) ON alley, bldg_type, bsmt_cond, bsmt_exposure, bsmt_qual, bsmtfin_type_1, bsmtfin_type_2, central_air, condition_1, condition_2, electrical, exter_cond, exter_qual, exterior_1st, exterior_2nd, fence, fireplace_qu, foundation, functional, garage_cond, garage_finish, garage_qual, garage_type, heating, heating_qc, house_style, kitchen_qual, land_contour, land_slope, lot_config, lot_shape, mas_vnr_type, misc_feature, ms_subclass, ms_zoning, neighborhood, paved_drive, pool_qc, roof_matl, roof_style, sale_condition, sale_type, street, utilities INTO NAME column_name VALUE value)
  WHERE value NOT IN ('NA', '') GROUP BY 1, 2),
unknown AS (SELECT * FROM vals v WHERE NOT EXISTS (
  SELECT 1 FROM attribute_levels l WHERE l.column_name = v.column_name AND l.level = v.value))
SELECT u.column_name, u.value, u.n_rows,
       (SELECT count(DISTINCT l.level) FROM attribute_levels l
        WHERE l.column_name = u.column_name AND lower(trim(l.level)) = lower(trim(u.value))) = 1 AS fixable
FROM unknown u
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM home_sales WHERE
  NOT ms_subclass IS NULL
  AND NOT (ms_zoning IS NULL OR ms_zoning IN ('NA', ''))
  AND NOT lot_area IS NULL
  AND NOT (alley IS NULL OR alley IN ('NA', ''))
  AND NOT (lot_shape IS NULL OR lot_shape IN ('NA', ''))
  AND NOT (land_contour IS NULL OR land_contour IN ('NA', ''))
  AND NOT (lot_config IS NULL OR lot_config IN ('NA', ''))
  AND NOT (land_slope IS NULL OR land_slope IN ('NA', ''))
  AND NOT (neighborhood IS NULL OR neighborhood IN ('NA', ''))
  AND NOT (condition_1 IS NULL OR condition_1 IN ('NA', ''))
  AND NOT (bldg_type IS NULL OR bldg_type IN ('NA', ''))
  AND NOT (house_style IS NULL OR house_style IN ('NA', ''))
  AND NOT overall_qual IS NULL
  AND NOT overall_cond IS NULL
  AND NOT year_built IS NULL
  AND NOT year_remod_add IS NULL
  AND NOT (roof_style IS NULL OR roof_style IN ('NA', ''))
  AND NOT (exterior_1st IS NULL OR exterior_1st IN ('NA', ''))
  AND NOT (exterior_2nd IS NULL OR exterior_2nd IN ('NA', ''))
  AND NOT (mas_vnr_type IS NULL OR mas_vnr_type IN ('NA', ''))
  AND NOT mas_vnr_area IS NULL
  AND NOT (exter_qual IS NULL OR exter_qual IN ('NA', ''))
  AND NOT (exter_cond IS NULL OR exter_cond IN ('NA', ''))
  AND NOT (foundation IS NULL OR foundation IN ('NA', ''))
  AND NOT (bsmt_qual IS NULL OR bsmt_qual IN ('NA', ''))
  AND NOT (bsmt_cond IS NULL OR bsmt_cond IN ('NA', ''))
  AND NOT (bsmt_exposure IS NULL OR bsmt_exposure IN ('NA', ''))
  AND NOT (bsmtfin_type_1 IS NULL OR bsmtfin_type_1 IN ('NA', ''))
  AND NOT bsmtfin_sf_1 IS NULL
  AND NOT (bsmtfin_type_2 IS NULL OR bsmtfin_type_2 IN ('NA', ''))
  AND NOT bsmtfin_sf_2 IS NULL
  AND NOT bsmt_unf_sf IS NULL
  AND NOT total_bsmt_sf IS NULL
  AND NOT (heating_qc IS NULL OR heating_qc IN ('NA', ''))
  AND NOT (central_air IS NULL OR central_air IN ('NA', ''))
  AND NOT (electrical IS NULL OR electrical IN ('NA', ''))
  AND NOT first_flr_sf IS NULL
  AND NOT second_flr_sf IS NULL
  AND NOT low_qual_fin_sf IS NULL
  AND NOT gr_liv_area IS NULL
  AND NOT bsmt_full_bath IS NULL
  AND NOT bsmt_half_bath IS NULL
  AND NOT full_bath IS NULL
  AND NOT half_bath IS NULL
  AND NOT bedroom_abvgr IS NULL
  AND NOT kitchen_abvgr IS NULL
  AND NOT (kitchen_qual IS NULL OR kitchen_qual IN ('NA', ''))
  AND NOT totrms_abvgrd IS NULL
  AND NOT (functional IS NULL OR functional IN ('NA', ''))
  AND NOT fireplaces IS NULL
  AND NOT (fireplace_qu IS NULL OR fireplace_qu IN ('NA', ''))
  AND NOT (garage_type IS NULL OR garage_type IN ('NA', ''))
  AND NOT (garage_finish IS NULL OR garage_finish IN ('NA', ''))
  AND NOT garage_cars IS NULL
  AND NOT garage_area IS NULL
  AND NOT (garage_qual IS NULL OR garage_qual IN ('NA', ''))
  AND NOT (garage_cond IS NULL OR garage_cond IN ('NA', ''))
  AND NOT (paved_drive IS NULL OR paved_drive IN ('NA', ''))
  AND NOT wood_deck_sf IS NULL
  AND NOT open_porch_sf IS NULL
  AND NOT enclosed_porch IS NULL
  AND NOT three_ssn_porch IS NULL
  AND NOT screen_porch IS NULL
  AND NOT pool_area IS NULL
  AND NOT (fence IS NULL OR fence IN ('NA', ''))
  AND NOT (misc_feature IS NULL OR misc_feature IN ('NA', ''))
  AND NOT misc_val IS NULL
  AND NOT mo_sold IS NULL
  AND NOT yr_sold IS NULL
  AND NOT (sale_type IS NULL OR sale_type IN ('NA', ''))
  AND NOT (sale_condition IS NULL OR sale_condition IN ('NA', ''))
  AND NOT sale_price IS NULL
"""

FILL_CATEGORICALS_SQL = """
SELECT order_no, recorded_at, CASE WHEN ms_subclass IS NULL OR CAST(ms_subclass AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(ms_subclass AS VARCHAR) END AS ms_subclass, CASE WHEN ms_zoning IS NULL OR CAST(ms_zoning AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(ms_zoning AS VARCHAR) END AS ms_zoning, CASE WHEN alley IS NULL OR CAST(alley AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(alley AS VARCHAR) END AS alley, CASE WHEN lot_shape IS NULL OR CAST(lot_shape AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(lot_shape AS VARCHAR) END AS lot_shape, CASE WHEN land_contour IS NULL OR CAST(land_contour AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(land_contour AS VARCHAR) END AS land_contour, CASE WHEN lot_config IS NULL OR CAST(lot_config AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(lot_config AS VARCHAR) END AS lot_config, CASE WHEN land_slope IS NULL OR CAST(land_slope AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(land_slope AS VARCHAR) END AS land_slope, CASE WHEN neighborhood IS NULL OR CAST(neighborhood AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(neighborhood AS VARCHAR) END AS neighborhood, CASE WHEN condition_1 IS NULL OR CAST(condition_1 AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(condition_1 AS VARCHAR) END AS condition_1, CASE WHEN bldg_type IS NULL OR CAST(bldg_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bldg_type AS VARCHAR) END AS bldg_type, CASE WHEN house_style IS NULL OR CAST(house_style AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(house_style AS VARCHAR) END AS house_style, CASE WHEN roof_style IS NULL OR CAST(roof_style AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(roof_style AS VARCHAR) END AS roof_style, CASE WHEN exterior_1st IS NULL OR CAST(exterior_1st AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exterior_1st AS VARCHAR) END AS exterior_1st, CASE WHEN exterior_2nd IS NULL OR CAST(exterior_2nd AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exterior_2nd AS VARCHAR) END AS exterior_2nd, CASE WHEN mas_vnr_type IS NULL OR CAST(mas_vnr_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(mas_vnr_type AS VARCHAR) END AS mas_vnr_type, CASE WHEN exter_qual IS NULL OR CAST(exter_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exter_qual AS VARCHAR) END AS exter_qual, CASE WHEN exter_cond IS NULL OR CAST(exter_cond AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(exter_cond AS VARCHAR) END AS exter_cond, CASE WHEN foundation IS NULL OR CAST(foundation AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(foundation AS VARCHAR) END AS foundation, CASE WHEN bsmt_qual IS NULL OR CAST(bsmt_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmt_qual AS VARCHAR) END AS bsmt_qual, CASE WHEN bsmt_cond IS NULL OR CAST(bsmt_cond AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmt_cond AS VARCHAR) END AS bsmt_cond, CASE WHEN bsmt_exposure IS NULL OR CAST(bsmt_exposure AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmt_exposure AS VARCHAR) END AS bsmt_exposure, CASE WHEN bsmtfin_type_1 IS NULL OR CAST(bsmtfin_type_1 AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmtfin_type_1 AS VARCHAR) END AS bsmtfin_type_1, CASE WHEN bsmtfin_type_2 IS NULL OR CAST(bsmtfin_type_2 AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(bsmtfin_type_2 AS VARCHAR) END AS bsmtfin_type_2, CASE WHEN heating_qc IS NULL OR CAST(heating_qc AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(heating_qc AS VARCHAR) END AS heating_qc, CASE WHEN central_air IS NULL OR CAST(central_air AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(central_air AS VARCHAR) END AS central_air, CASE WHEN electrical IS NULL OR CAST(electrical AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(electrical AS VARCHAR) END AS electrical, CASE WHEN kitchen_qual IS NULL OR CAST(kitchen_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(kitchen_qual AS VARCHAR) END AS kitchen_qual, CASE WHEN functional IS NULL OR CAST(functional AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(functional AS VARCHAR) END AS functional, CASE WHEN fireplace_qu IS NULL OR CAST(fireplace_qu AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(fireplace_qu AS VARCHAR) END AS fireplace_qu, CASE WHEN garage_type IS NULL OR CAST(garage_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_type AS VARCHAR) END AS garage_type, CASE WHEN garage_finish IS NULL OR CAST(garage_finish AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_finish AS VARCHAR) END AS garage_finish, CASE WHEN garage_qual IS NULL OR CAST(garage_qual AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_qual AS VARCHAR) END AS garage_qual, CASE WHEN garage_cond IS NULL OR CAST(garage_cond AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(garage_cond AS VARCHAR) END AS garage_cond, CASE WHEN paved_drive IS NULL OR CAST(paved_drive AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(paved_drive AS VARCHAR) END AS paved_drive, CASE WHEN fence IS NULL OR CAST(fence AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(fence AS VARCHAR) END AS fence, CASE WHEN misc_feature IS NULL OR CAST(misc_feature AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(misc_feature AS VARCHAR) END AS misc_feature, CASE WHEN sale_type IS NULL OR CAST(sale_type AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(sale_type AS VARCHAR) END AS sale_type, CASE WHEN sale_condition IS NULL OR CAST(sale_condition AS VARCHAR) IN ('NA', '') THEN 'UNKNOWN' ELSE CAST(sale_condition AS VARCHAR) END AS sale_condition FROM home_sales
"""
