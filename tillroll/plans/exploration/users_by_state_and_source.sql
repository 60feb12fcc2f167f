SELECT state, sign_up_source, count(*) AS n_rows FROM users GROUP BY ALL
