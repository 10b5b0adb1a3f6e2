SELECT
    id,
    ln(1 + budget) AS log_budget,
    if(budget < 15000000, 1, 0) AS is_low_budget,
    if(budget >= 15000000 AND budget < 100000000, 1, 0) AS is_mid_budget,
    if(budget >= 100000000, 1, 0) AS is_blockbuster_budget,
    ln(1 + revenue) AS log_revenue,
    (revenue - budget) / budget AS roi,
    revenue - budget AS profit,
    if(revenue > budget, 1, 0) AS is_profitable
FROM films
WHERE budget > 0 AND revenue > 0
