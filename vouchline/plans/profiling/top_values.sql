SELECT * FROM ranked_values WHERE value_rank <= 10
