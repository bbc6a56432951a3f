SELECT event_type, count(*) AS row_count, regr_slope(ln(tickets), ln(price)) AS elasticity,
       regr_intercept(ln(tickets), ln(price)) AS intercept,
       CASE WHEN count(DISTINCT tickets) > 1 THEN regr_r2(ln(tickets), ln(price)) END AS r_squared
FROM clean_events
GROUP BY event_type
HAVING count(*) >= 10 AND count(DISTINCT price) > 1
