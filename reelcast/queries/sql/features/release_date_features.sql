SELECT
    id,
    release_date,
    year(release_date)::INT AS release_year,
    month(release_date)::INT AS release_month,
    day(release_date)::INT AS release_day,
    (isodow(release_date) - 1)::INT AS release_dayofweek,
    quarter(release_date)::INT AS release_quarter,
    if(isodow(release_date) >= 5, 1, 0) AS is_weekend_release,
    if(month(release_date) BETWEEN 5 AND 8, 1, 0) AS is_summer_release,
    if(month(release_date) >= 11, 1, 0) AS is_holiday_release,
    (release_date - DATE '2000-01-01')::INT AS days_since_2000
FROM ${dated_films}
