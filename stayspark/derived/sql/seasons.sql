SELECT *, unnest(months) AS season_month
FROM (VALUES ('peak', [6, 7, 8], 1.18, 82, 94),
             ('shoulder', [4, 5, 9, 10], 1.00, 68, 88),
             ('low', [1, 2, 3, 11, 12], 0.82, 55, 82))
    AS seasons(stratum, months, factor, first_cut, second_cut)
