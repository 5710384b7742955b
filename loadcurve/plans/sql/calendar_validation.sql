SELECT nom_vacances, zone, start_date, end_date, problem
FROM (
  SELECT *,
    CASE
      WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_date'
      WHEN end_date < start_date THEN 'reversed'
      WHEN zone IS NULL OR upper(CLEAN_TEXT(zone)) NOT IN ('A', 'B', 'C') THEN 'bad_zone'
      WHEN zone <> upper(CLEAN_TEXT(zone)) THEN 'untidy_zone'
      WHEN nom_vacances IS NULL OR nom_vacances <> CLEAN_TEXT(nom_vacances) THEN 'untidy_name'
      WHEN count(*) OVER (PARTITION BY nom_vacances, zone, start_date, end_date) > 1 THEN 'repeated'
    END AS problem
  FROM school_periods
) checked
WHERE problem IS NOT NULL
