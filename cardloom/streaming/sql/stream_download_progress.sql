SELECT moment::DATE AS fetch_date, hour(moment)::INT AS fetch_hour, count(*) AS n_fetches,
       count(*) FILTER (status = 200) AS n_succeeded,
       count(*) FILTER (status IS NULL) AS n_timed_out,
       count(*) FILTER (status <> 200) AS n_failed,
       coalesce(sum(size_bytes) FILTER (status = 200), 0)::BIGINT AS succeeded_bytes
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS moment FROM image_fetches)
GROUP BY ALL
