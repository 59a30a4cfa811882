SELECT sale_date, channel, count(*) FILTER (counts) AS sale_count, sum(if(counts, amount, 0))::DOUBLE AS total_sales,
       count(*) FILTER (received_at::DATE - sale_date > 7) AS late_rows
FROM (SELECT *, is_first AND first_received_at::DATE - sale_date <= 7 AS counts FROM ${steps/sound_rows})
GROUP BY ALL
