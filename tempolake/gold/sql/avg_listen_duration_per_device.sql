-- Mean listening time per device.
SELECT device_type, avg(listen_duration) AS avg_listen_duration FROM fact_stream GROUP BY ALL
