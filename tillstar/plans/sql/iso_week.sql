SELECT sale_date, year, week_of_year FROM ${build_date_dim}
