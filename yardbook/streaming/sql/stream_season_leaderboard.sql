-- uses: winning_messages
SELECT season, player_id, count(*) AS tournaments_played, sum(made_cut)::BIGINT AS cuts_made,
       round(sum(sg_total), 9) AS sum_sg_total, round(avg(sg_total), 9) AS avg_sg_total,
       rank() OVER (PARTITION BY season ORDER BY sum_sg_total DESC)::INTEGER AS sum_sg_total_rank
FROM winning_messages
WHERE season > 2016
GROUP BY season, player_id
