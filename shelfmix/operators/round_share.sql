-- Each distinct unit count as a share of 40, rounded half to even on the binary value.
SELECT DISTINCT units, round_even(CAST(units AS DOUBLE) / 40.0 * 100, 0) / 100 AS share
FROM unit_sales WHERE units IS NOT NULL
