WITH judged AS (
    UNPIVOT (
        SELECT
            revenue,
            budget >= 100000000 AS big_budget,
            budget < 20000000 AS low_budget,
            is_franchise <> 0 AS franchise,
            (certification IN ('G', 'PG')) IS TRUE AS family_rating,
            (certification = 'R') IS TRUE AS r_rating,
            month(release_date) BETWEEN 5 AND 8 AS summer,
            month(release_date) >= 11 AS holiday,
            month(release_date) IN (1, 2, 9) AS weak_window,
            regexp_matches(production_companies, 'Disney|Marvel|Pixar|Warner|Universal') IS TRUE
                AS major_studio,
            contains(genres, 'Animation') IS TRUE AS animation
        FROM ${usable_films}
    ) ON COLUMNS(* EXCLUDE (revenue)) INTO NAME factor VALUE has_it
)
SELECT
    factor,
    count(*) FILTER (has_it) AS films_with,
    count(*) FILTER (NOT has_it) AS films_without,
    avg(revenue) FILTER (has_it) AS avg_revenue_with,
    avg(revenue) FILTER (NOT has_it) AS avg_revenue_without,
    avg_revenue_with / avg_revenue_without AS revenue_ratio
FROM judged
GROUP BY factor
