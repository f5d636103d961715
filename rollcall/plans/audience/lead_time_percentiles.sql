WITH leads AS (
  SELECT group_country, response,
         list_sort(list(floor(("time"::BIGINT * 1000 - epoch_us(archived_at)) / 1e6)::BIGINT))
           AS sorted
  FROM rsvp_archive
  WHERE response IN ('yes', 'no') AND regexp_full_match("time", '[0-9]{1,13}')
  GROUP BY ALL
)
SELECT group_country, response, len(sorted) AS documents,
       len([gap FOR gap IN sorted IF gap < 0]) AS after_start,
       sorted[(documents * 10 + 99) // 100] AS p10_seconds,
       sorted[(documents * 50 + 99) // 100] AS p50_seconds,
       sorted[(documents * 90 + 99) // 100] AS p90_seconds
FROM leads
