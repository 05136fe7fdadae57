-- Stored daily energy of the closed span [2025-06-01, 2026-06-30].
SELECT inverter_sn, day, energy_kwh FROM daily_yield WHERE day BETWEEN DATE '2025-06-01' AND DATE '2026-06-30'
