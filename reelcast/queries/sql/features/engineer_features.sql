SELECT *
FROM (SELECT * EXCLUDE (release_date, certification) FROM films)
JOIN ${release_date_features} USING (id)
JOIN ${genre_flags} USING (id)
JOIN ${star_power_features} USING (id)
JOIN ${budget_and_return_features} USING (id)
JOIN ${studio_flags} USING (id)
JOIN ${director_history} USING (id)
JOIN ${lead_actor_history} USING (id)
JOIN ${month_competition} USING (id)
JOIN ${keyword_flags} USING (id)
JOIN ${title_features} USING (id)
JOIN ${certification_features} USING (id)
JOIN ${marketing_features} USING (id)
JOIN ${crew_features} USING (id)
