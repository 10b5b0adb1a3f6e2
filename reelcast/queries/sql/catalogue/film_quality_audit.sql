WITH judged AS (
    UNPIVOT (
        SELECT
            id,
            budget <= 0 OR revenue <= 0 AS unknown_amount,
            id NOT IN (SELECT id FROM ${dated_films}) AS unusable_release_date,
            budget BETWEEN 1 AND 999 AS implausible_budget,
            coalesce(runtime, 0) <= 0 AS unknown_runtime,
            coalesce(director_name, '') = '' AS no_director,
            coalesce(actor_1_name, '') = '' AS no_lead,
            list_bool_or([
                regexp_matches(name, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$') FOR name IN [director_name, actor_1_name]
            ]) IS TRUE AS padded_name,
            (nullif(actor_1_name, '') IN (actor_2_name, actor_3_name)) IS TRUE AS lead_billed_twice,
            director_popularity + actor_1_popularity + actor_2_popularity + actor_3_popularity IS NULL
                AS missing_popularity,
            certification_clean = 'Other' AS unrecognised_rating
        FROM films JOIN ${certification_features} USING (id)
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME flaw VALUE has_it
)
SELECT
    flaw,
    count(*) FILTER (has_it) AS film_count,
    film_count / count(*) AS share,
    min(id) FILTER (has_it) AS example_id
FROM judged
GROUP BY flaw
