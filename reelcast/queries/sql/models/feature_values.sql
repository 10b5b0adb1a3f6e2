UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM ${build_model_table})
ON COLUMNS(* EXCLUDE (id, log_revenue)) INTO NAME feature VALUE amount
