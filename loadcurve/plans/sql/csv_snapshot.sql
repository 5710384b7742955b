SELECT timestamp, sous_profil, cp FROM coefficient_store
