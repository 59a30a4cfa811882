SELECT sale_date, day, month, year FROM ${build_date_dim}
