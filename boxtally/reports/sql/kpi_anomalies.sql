WITH points AS $daily_points,
marked AS (
    SELECT market, segment, metric, p.business_day, p.value,
           median(CAST(earlier.value AS DOUBLE)) AS baseline, greatest(mad(CAST(earlier.value AS DOUBLE)), 1) AS spread
    FROM points p
    JOIN points earlier USING (market, segment, metric)
    WHERE p.business_day - earlier.business_day BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) = 28
)
SELECT *, (value - baseline) / spread AS score FROM marked WHERE abs(score) >= 5
