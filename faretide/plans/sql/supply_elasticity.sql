SELECT if(min(surge) < max(surge), regr_slope(ln(drivers), ln(surge)), NULL) AS elasticity, count(*) AS n_zone_hours
FROM panel
WHERE drivers > 0 AND surge > 0
