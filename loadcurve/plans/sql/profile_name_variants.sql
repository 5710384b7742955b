SELECT sous_profil AS raw_name, upper(CLEAN_TEXT(sous_profil)) AS clean_name, count(*) AS n_rows,
       coalesce(sous_profil = upper(CLEAN_TEXT(sous_profil)), false) AS is_clean
FROM coefficient_records GROUP BY sous_profil
