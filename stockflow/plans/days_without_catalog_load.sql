-- uses: report_calendar, daily_catalog
SELECT date, day_of_week FROM report_calendar r
WHERE date BETWEEN (SELECT min(date) FROM daily_catalog) AND (SELECT max(date) FROM daily_catalog)
  AND NOT EXISTS (SELECT 1 FROM daily_catalog c WHERE c.date = r.date)
