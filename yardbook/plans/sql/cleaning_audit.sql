-- uses: counted_results
SELECT season,
       count(*) AS raw_rows,
       count(*) FILTER (copies > 1) AS dropped_repeats,
       count(*) FILTER (copies = 1) AS before_season_cut,
       count(*) FILTER (copies = 1 AND (season IS NULL OR season <= 2016)) AS dropped_by_season,
       count(*) FILTER (copies = 1 AND season > 2016) AS cleaned_rows
FROM counted_results
GROUP BY season
