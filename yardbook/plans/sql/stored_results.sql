-- The stored results with NaN read as null.
SELECT * REPLACE (
    if(isnan(hole_dkp), NULL, hole_dkp) AS hole_dkp,
    if(isnan(hole_fdp), NULL, hole_fdp) AS hole_fdp,
    if(isnan(streak_fdp), NULL, streak_fdp) AS streak_fdp,
    if(isnan(pos), NULL, pos) AS pos,
    if(isnan(total_dkp), NULL, total_dkp) AS total_dkp,
    if(isnan(total_fdp), NULL, total_fdp) AS total_fdp,
    if(isnan(purse), NULL, purse) AS purse,
    if(isnan(sg_putt), NULL, sg_putt) AS sg_putt,
    if(isnan(sg_arg), NULL, sg_arg) AS sg_arg,
    if(isnan(sg_app), NULL, sg_app) AS sg_app,
    if(isnan(sg_ott), NULL, sg_ott) AS sg_ott,
    if(isnan(sg_t2g), NULL, sg_t2g) AS sg_t2g,
    if(isnan(sg_total), NULL, sg_total) AS sg_total)
FROM raw_results
