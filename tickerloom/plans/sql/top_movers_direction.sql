-- The first ten top movers as gains or losses.
SELECT * EXCLUDE (place), if(daily_return_percent > 0, 'Gain', 'Loss') AS direction, place
FROM (${top_movers})
WHERE place <= 10
