SELECT orden, trabajo, if(filas > 0, 'cargado', 'sin_datos') AS estado, filas
FROM (
  SELECT 1, 'price_index_sheet_load', count(*)
    FROM price_index_sheet_load
  UNION ALL SELECT 2, 'employment_sheet_load', count(*)
    FROM employment_sheet_load
  UNION ALL SELECT 3, 'basket_sheet_load', count(*)
    FROM basket_sheet_load
  UNION ALL SELECT 4, 'dashboard_sheet_load', count(*)
    FROM dashboard_sheet_load
  UNION ALL SELECT 5, 'pensionable_pay_gated_load', count(*)
    FROM pensionable_pay_gated_load
  UNION ALL SELECT 6, 'industry_index_sheet_load', count(*)
    FROM industry_index_sheet_load
  UNION ALL SELECT 7, 'provincial_industry_sheet_load', count(*)
    FROM provincial_industry_sheet_load
  UNION ALL SELECT 8, 'minimum_wage_csv_load', count(*)
    FROM minimum_wage_csv_load
  UNION ALL SELECT 9, 'vehicle_registrations_year_refresh', count(*)
    FROM vehicle_registrations_year_refresh
  UNION ALL SELECT 10, 'activity_sheet_load', count(*)
    FROM activity_sheet_load
  UNION ALL SELECT 11, 'labour_survey_load', count(*)
    FROM labour_survey_load
  UNION ALL SELECT 12, 'construction_sheet_load', count(*)
    FROM construction_sheet_load
  UNION ALL SELECT 13, 'expectations_nowcast', count(*)
    FROM expectations_nowcast
  UNION ALL SELECT 14, 'wage_index_csv_load', count(*)
    FROM wage_index_csv_load
  UNION ALL SELECT 15, 'city_inflation_sheet_load', count(*)
    FROM city_inflation_sheet_load
  UNION ALL SELECT 16, 'online_inflation_page_load', count(*)
    FROM online_inflation_page_load
  UNION ALL SELECT 17, 'household_survey_load', count(*)
    FROM household_survey_load
  UNION ALL SELECT 18, 'air_passengers_sheet_load', count(*)
    FROM air_passengers_sheet_load
) jobs(orden, trabajo, filas)
