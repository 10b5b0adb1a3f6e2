SELECT
    id,
    if(regexp_matches(
        production_companies,
        'Warner Bros|Universal Pictures|Disney|Paramount|20th Century|Sony Pictures|Columbia Pictures|'
            || 'Marvel Studios|Lucasfilm|Pixar|DreamWorks|Lionsgate|New Line Cinema|Legendary',
        'i'
    ), 1, 0) AS has_major_studio,
    if(regexp_matches(production_companies, 'Disney|Pixar|Marvel Studios|Lucasfilm', 'i'), 1, 0) AS is_disney,
    if(regexp_matches(production_companies, 'Warner Bros|DC|New Line', 'i'), 1, 0) AS is_warner,
    if(regexp_matches(production_companies, 'Universal Pictures|Illumination|Amblin', 'i'), 1, 0)
        AS is_universal
FROM films
