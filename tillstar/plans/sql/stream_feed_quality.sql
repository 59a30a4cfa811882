SELECT window_start, channel, count(*) AS raw_rows, count(reason) AS faulty_rows,
       raw_rows >= 20 AND 5 * faulty_rows > raw_rows AS alert
FROM (SELECT *, received_at::DATE - unnest(range(7))::INTEGER AS window_start FROM ${steps/cleaned_feed})
GROUP BY window_start, channel
