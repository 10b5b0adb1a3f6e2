SELECT scenario_id, len(problems) = 0 AS is_valid, problems
FROM (
    SELECT scenario_id, list_filter([
        CASE WHEN budget NOT BETWEEN 1000000 AND 400000000 THEN 'budget' END,
        CASE WHEN runtime NOT BETWEEN 80 AND 200 THEN 'runtime' END,
        CASE WHEN NOT list_has_all(known, [coalesce(one, '') FOR one IN genres]) THEN 'genres' END,
        CASE WHEN coalesce(certification, '') NOT IN ('G', 'PG', 'PG-13', 'R') THEN 'certification' END,
        CASE WHEN year(release_date) NOT BETWEEN 2025 AND 2030 THEN 'release_date' END,
        CASE WHEN num_trailers NOT BETWEEN 0 AND 5 THEN 'num_trailers' END,
        CASE WHEN marketing_lead_days NOT BETWEEN 0 AND 365 THEN 'marketing_lead_days' END,
        CASE WHEN social_media NOT BETWEEN 0 AND 3 THEN 'social_media' END,
        CASE WHEN international_reach NOT BETWEEN 0 AND 50 THEN 'international_reach' END,
        CASE WHEN release_countries NOT BETWEEN 1 AND 50 THEN 'release_countries' END
    ], lambda code: code IS NOT NULL) AS problems
    FROM (SELECT *, (SELECT list(genre) FROM ${genre_names}) AS known FROM ${distinct_scenarios})
)
