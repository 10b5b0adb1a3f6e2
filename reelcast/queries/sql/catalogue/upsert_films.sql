SELECT * FROM ${updated_films} WHERE budget > 0 AND revenue > 0
