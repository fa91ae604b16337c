-- The clean modelling table: latest delivery per sale, NA and '' as null,
-- then the seven repair steps in order (see cleaning.clean_stages).
WITH latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY recorded_at DESC) AS _rn FROM home_sales)
  WHERE _rn = 1),
s0 AS (SELECT * REPLACE (
    CASE WHEN ms_zoning IN ('NA', '') THEN NULL ELSE ms_zoning END AS ms_zoning,
    CASE WHEN street IN ('NA', '') THEN NULL ELSE street END AS street,
    CASE WHEN alley IN ('NA', '') THEN NULL ELSE alley END AS alley,
    CASE WHEN lot_shape IN ('NA', '') THEN NULL ELSE lot_shape END AS lot_shape,
    CASE WHEN land_contour IN ('NA', '') THEN NULL ELSE land_contour END AS land_contour,
    CASE WHEN utilities IN ('NA', '') THEN NULL ELSE utilities END AS utilities,
    CASE WHEN lot_config IN ('NA', '') THEN NULL ELSE lot_config END AS lot_config,
    CASE WHEN land_slope IN ('NA', '') THEN NULL ELSE land_slope END AS land_slope,
    CASE WHEN neighborhood IN ('NA', '') THEN NULL ELSE neighborhood END AS neighborhood,
    CASE WHEN condition_1 IN ('NA', '') THEN NULL ELSE condition_1 END AS condition_1,
    CASE WHEN condition_2 IN ('NA', '') THEN NULL ELSE condition_2 END AS condition_2,
    CASE WHEN bldg_type IN ('NA', '') THEN NULL ELSE bldg_type END AS bldg_type,
    CASE WHEN house_style IN ('NA', '') THEN NULL ELSE house_style END AS house_style,
    CASE WHEN roof_style IN ('NA', '') THEN NULL ELSE roof_style END AS roof_style,
    CASE WHEN roof_matl IN ('NA', '') THEN NULL ELSE roof_matl END AS roof_matl,
    CASE WHEN exterior_1st IN ('NA', '') THEN NULL ELSE exterior_1st END AS exterior_1st,
    CASE WHEN exterior_2nd IN ('NA', '') THEN NULL ELSE exterior_2nd END AS exterior_2nd,
    CASE WHEN mas_vnr_type IN ('NA', '') THEN NULL ELSE mas_vnr_type END AS mas_vnr_type,
    CASE WHEN exter_qual IN ('NA', '') THEN NULL ELSE exter_qual END AS exter_qual,
    CASE WHEN exter_cond IN ('NA', '') THEN NULL ELSE exter_cond END AS exter_cond,
    CASE WHEN foundation IN ('NA', '') THEN NULL ELSE foundation END AS foundation,
    CASE WHEN bsmt_qual IN ('NA', '') THEN NULL ELSE bsmt_qual END AS bsmt_qual,
    CASE WHEN bsmt_cond IN ('NA', '') THEN NULL ELSE bsmt_cond END AS bsmt_cond,
    CASE WHEN bsmt_exposure IN ('NA', '') THEN NULL ELSE bsmt_exposure END AS bsmt_exposure,
    CASE WHEN bsmtfin_type_1 IN ('NA', '') THEN NULL ELSE bsmtfin_type_1 END AS bsmtfin_type_1,
    CASE WHEN bsmtfin_type_2 IN ('NA', '') THEN NULL ELSE bsmtfin_type_2 END AS bsmtfin_type_2,
    CASE WHEN heating IN ('NA', '') THEN NULL ELSE heating END AS heating,
    CASE WHEN heating_qc IN ('NA', '') THEN NULL ELSE heating_qc END AS heating_qc,
    CASE WHEN central_air IN ('NA', '') THEN NULL ELSE central_air END AS central_air,
    CASE WHEN electrical IN ('NA', '') THEN NULL ELSE electrical END AS electrical,
    CASE WHEN kitchen_qual IN ('NA', '') THEN NULL ELSE kitchen_qual END AS kitchen_qual,
    CASE WHEN functional IN ('NA', '') THEN NULL ELSE functional END AS functional,
    CASE WHEN fireplace_qu IN ('NA', '') THEN NULL ELSE fireplace_qu END AS fireplace_qu,
    CASE WHEN garage_type IN ('NA', '') THEN NULL ELSE garage_type END AS garage_type,
    CASE WHEN garage_finish IN ('NA', '') THEN NULL ELSE garage_finish END AS garage_finish,
    CASE WHEN garage_qual IN ('NA', '') THEN NULL ELSE garage_qual END AS garage_qual,
    CASE WHEN garage_cond IN ('NA', '') THEN NULL ELSE garage_cond END AS garage_cond,
    CASE WHEN paved_drive IN ('NA', '') THEN NULL ELSE paved_drive END AS paved_drive,
    CASE WHEN pool_qc IN ('NA', '') THEN NULL ELSE pool_qc END AS pool_qc,
    CASE WHEN fence IN ('NA', '') THEN NULL ELSE fence END AS fence,
    CASE WHEN misc_feature IN ('NA', '') THEN NULL ELSE misc_feature END AS misc_feature,
    CASE WHEN sale_type IN ('NA', '') THEN NULL ELSE sale_type END AS sale_type,
    CASE WHEN sale_condition IN ('NA', '') THEN NULL ELSE sale_condition END AS sale_condition) FROM latest),
s1 AS (SELECT * FROM s0 WHERE garage_yr_blt IS DISTINCT FROM 2207),
s2 AS (SELECT * REPLACE (coalesce(alley, 'No Alley') AS alley, coalesce(fireplace_qu, 'No Fireplace') AS fireplace_qu,
    coalesce(fence, 'No Fence') AS fence, coalesce(misc_feature, 'None') AS misc_feature) FROM s1),
s3 AS (SELECT * REPLACE (coalesce(garage_type, 'No Garage') AS garage_type, coalesce(garage_finish, 'No Garage') AS garage_finish, coalesce(garage_qual, 'No Garage') AS garage_qual, coalesce(garage_cond, 'No Garage') AS garage_cond)
  FROM s2 WHERE NOT coalesce(garage_area > 0 AND (garage_type IS NULL OR garage_finish IS NULL OR garage_qual IS NULL OR garage_cond IS NULL), false)),
s4 AS (SELECT * FROM s3 WHERE coalesce(CAST(bsmtfin_sf_1 AS BIGINT) + bsmtfin_sf_2 + bsmt_unf_sf = total_bsmt_sf, false)),
s5 AS (SELECT * REPLACE (CASE WHEN total_bsmt_sf = 0 AND bsmt_full_bath IS NULL THEN 0 ELSE bsmt_full_bath END AS bsmt_full_bath,
    CASE WHEN total_bsmt_sf = 0 AND bsmt_half_bath IS NULL THEN 0 ELSE bsmt_half_bath END AS bsmt_half_bath) FROM s4),
s6 AS (SELECT * REPLACE (coalesce(bsmt_qual, 'No Basement') AS bsmt_qual, coalesce(bsmt_cond, 'No Basement') AS bsmt_cond, coalesce(bsmt_exposure, 'No Basement') AS bsmt_exposure, coalesce(bsmtfin_type_1, 'No Basement') AS bsmtfin_type_1, coalesce(bsmtfin_type_2, 'No Basement') AS bsmtfin_type_2)
  FROM s5 WHERE NOT coalesce(total_bsmt_sf > 0 AND (bsmt_qual IS NULL OR bsmt_cond IS NULL OR bsmt_exposure IS NULL OR bsmtfin_type_1 IS NULL OR bsmtfin_type_2 IS NULL), false)),
clean_sales AS (SELECT * FROM s6 WHERE
  ms_subclass IS NOT NULL
  AND ms_zoning IS NOT NULL
  AND lot_area IS NOT NULL
  AND alley IS NOT NULL
  AND lot_shape IS NOT NULL
  AND land_contour IS NOT NULL
  AND lot_config IS NOT NULL
  AND land_slope IS NOT NULL
  AND neighborhood IS NOT NULL
  AND condition_1 IS NOT NULL
  AND bldg_type IS NOT NULL
  AND house_style IS NOT NULL
  AND overall_qual IS NOT NULL
  AND overall_cond IS NOT NULL
  AND year_built IS NOT NULL
  AND year_remod_add IS NOT NULL
  AND roof_style IS NOT NULL
  AND exterior_1st IS NOT NULL
  AND exterior_2nd IS NOT NULL
  AND mas_vnr_type IS NOT NULL
  AND mas_vnr_area IS NOT NULL
  AND exter_qual IS NOT NULL
  AND exter_cond IS NOT NULL
  AND foundation IS NOT NULL
  AND bsmt_qual IS NOT NULL
  AND bsmt_cond IS NOT NULL
  AND bsmt_exposure IS NOT NULL
  AND bsmtfin_type_1 IS NOT NULL
  AND bsmtfin_sf_1 IS NOT NULL
  AND bsmtfin_type_2 IS NOT NULL
  AND bsmtfin_sf_2 IS NOT NULL
  AND bsmt_unf_sf IS NOT NULL
  AND total_bsmt_sf IS NOT NULL
  AND heating_qc IS NOT NULL
  AND central_air IS NOT NULL
  AND electrical IS NOT NULL
  AND first_flr_sf IS NOT NULL
  AND second_flr_sf IS NOT NULL
  AND low_qual_fin_sf IS NOT NULL
  AND gr_liv_area IS NOT NULL
  AND bsmt_full_bath IS NOT NULL
  AND bsmt_half_bath IS NOT NULL
  AND full_bath IS NOT NULL
  AND half_bath IS NOT NULL
  AND bedroom_abvgr IS NOT NULL
  AND kitchen_abvgr IS NOT NULL
  AND kitchen_qual IS NOT NULL
  AND totrms_abvgrd IS NOT NULL
  AND functional IS NOT NULL
  AND fireplaces IS NOT NULL
  AND fireplace_qu IS NOT NULL
  AND garage_type IS NOT NULL
  AND garage_finish IS NOT NULL
  AND garage_cars IS NOT NULL
  AND garage_area IS NOT NULL
  AND garage_qual IS NOT NULL
  AND garage_cond IS NOT NULL
  AND paved_drive IS NOT NULL
  AND wood_deck_sf IS NOT NULL
  AND open_porch_sf IS NOT NULL
  AND enclosed_porch IS NOT NULL
  AND three_ssn_porch IS NOT NULL
  AND screen_porch IS NOT NULL
  AND pool_area IS NOT NULL
  AND fence IS NOT NULL
  AND misc_feature IS NOT NULL
  AND misc_val IS NOT NULL
  AND mo_sold IS NOT NULL
  AND yr_sold IS NOT NULL
  AND sale_type IS NOT NULL
  AND sale_condition IS NOT NULL
  AND sale_price IS NOT NULL)
