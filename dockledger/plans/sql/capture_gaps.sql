SELECT station_id, lag(snapshot_at) OVER in_order AS gap_start, snapshot_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       lag(run_id) OVER in_order AS run_before, run_id AS run_after
FROM fact_station_status
WINDOW in_order AS (PARTITION BY station_id ORDER BY snapshot_at, run_id)
QUALIFY gap_seconds > 5400
