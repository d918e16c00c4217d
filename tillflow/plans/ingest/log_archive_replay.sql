SELECT DISTINCT seq, (arrival_ts AT TIME ZONE 'UTC')::DATE AS log_date, arrival_ts, value FROM collector_lines
