SELECT sale_date, quarter FROM ${build_date_dim}
