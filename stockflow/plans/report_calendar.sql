-- Report days: calendar days from 2020-09-07 moved forward two days; weekday name of the report day.
SELECT CAST(date + 2 AS DATE) AS date, CAST(dayofweek(date) AS INTEGER) AS day_of_week_num,
       dayname(CAST(date + 2 AS DATE)) AS day_of_week
FROM calendar_dates
WHERE date >= DATE '2020-09-07'
