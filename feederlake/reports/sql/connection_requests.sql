-- Each filed request once, with the day on which it left the queue.
SELECT DISTINCT *,
       if(coalesce(connected_on, withdrawn_on) IS NULL, NULL,
          greatest(coalesce(connected_on, withdrawn_on), requested_on)) AS closed_on,
       isfinite(rating_mw) AND rating_mw > 0 AS is_rated,
       CASE WHEN rating_mw <= 0.05 THEN 'small' WHEN rating_mw <= 1 THEN 'medium' ELSE 'large' END
           AS size_band
FROM connection_history
WHERE requested_on IS NOT NULL
