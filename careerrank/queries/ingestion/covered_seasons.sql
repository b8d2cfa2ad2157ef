SELECT format('{}-{:02d}', year, (year + 1) % 100) AS season, year >= 1996 AS modern
FROM range(1973, 2026) AS years (year)
