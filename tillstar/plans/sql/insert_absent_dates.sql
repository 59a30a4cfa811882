SELECT *, false AS inserted FROM date_dim
UNION ALL
SELECT *, true FROM ${build_date_dim} ANTI JOIN date_dim USING (sale_date)
