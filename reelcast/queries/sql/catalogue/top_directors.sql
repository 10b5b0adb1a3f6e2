SELECT
    name AS director_name,
    row_number() OVER (ORDER BY round(avg_popularity, 6) DESC NULLS LAST, name)::INT AS rank,
    avg_popularity
FROM ${person_profiles}
WHERE role = 'director'
QUALIFY rank <= 200
