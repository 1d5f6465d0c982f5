SELECT state, day,
       count(*) FILTER (arrival_day - day <= 7) AS on_time,
       count(*) FILTER (arrival_day - day > 7) AS late,
       count(*) AS doses,
       max(received_at) AS last_received_at
FROM {{ parsed_doses }}
WHERE state <> '' AND day <= arrival_day
GROUP BY state, day
