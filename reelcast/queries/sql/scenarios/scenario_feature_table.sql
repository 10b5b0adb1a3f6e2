SELECT * EXCLUDE (num_videos, num_translations, log_translations, high_international_reach)
FROM ${supplied_scenario_features}
