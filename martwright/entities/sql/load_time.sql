-- The trial jobs' load time, unless the connection sets another.
SELECT coalesce(getvariable('load_time')::TIMESTAMP, TIMESTAMP '2026-01-02')
