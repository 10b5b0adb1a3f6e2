SELECT DISTINCT * FROM scenarios
