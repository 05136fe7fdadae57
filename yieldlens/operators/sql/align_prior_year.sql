-- Each stored day with the stored energy of the same month and day a year back.
WITH p AS (SELECT inverter_sn, day, energy_kwh,
                  CASE WHEN NOT (month(day) = 2 AND day(day) = 29)
                       THEN make_date(year(day) - 1, month(day), day(day)) END AS prior_day FROM daily_yield)
SELECT p.inverter_sn, p.day, p.energy_kwh, p.prior_day, q.energy_kwh AS prior_energy_kwh
FROM p LEFT JOIN daily_yield q ON q.inverter_sn = p.inverter_sn AND q.day = p.prior_day
