SELECT name AS actor_name, row_number() OVER (ORDER BY name)::INT AS rank
FROM ${person_profiles}
WHERE role = 'actor'
QUALIFY rank <= 300
