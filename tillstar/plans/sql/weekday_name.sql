SELECT sale_date, day_of_week FROM ${build_date_dim}
