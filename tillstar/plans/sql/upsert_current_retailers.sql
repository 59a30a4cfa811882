WITH reports AS (
    SELECT retailer_id, row_no, received_at >= '2024-01-01' AS is_second, (received_at, row_no) AS arrival,
           {name: retailer_name, channel: channel, location: location} AS state
    FROM ${steps/sound_rows}
), outlets AS (
    SELECT retailer_id, min((is_second, row_no)) AS debut, bool_and(is_second) AS is_new,
           arg_max(state, arrival) AS latest, arg_max(state, arrival) FILTER (NOT is_second) AS earlier
    FROM reports
    GROUP BY ALL
)
SELECT retailer_id, row_number() OVER (ORDER BY debut) AS retailer_key, latest.*,
       CASE WHEN is_new THEN 'inserted' WHEN latest IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END
           AS change_type
FROM outlets
