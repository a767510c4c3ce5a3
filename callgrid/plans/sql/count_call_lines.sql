-- count_call_lines
SELECT count(*)::BIGINT AS n_lines FROM call_lines
