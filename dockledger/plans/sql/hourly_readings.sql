-- Each station's last fact in every clock hour.
-- uses: classified_facts
SELECT * FROM classified_facts
QUALIFY row_number() OVER (
    PARTITION BY station_id, clock_hour ORDER BY micros DESC, run_id DESC) = 1
