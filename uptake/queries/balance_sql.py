"""DuckDB reference SQL for the ``uptake.queries.balance`` queries that use no random sampling."""

PREVALENCES = """
SELECT dimension, segment, count(*) AS n_rows, sum(response)::BIGINT AS positives,
       avg(response) AS prevalence
FROM (
    SELECT response,
           unnest(['all', 'region_code', 'policy_sales_channel']) AS dimension,
           unnest(['all', coalesce(region_code::VARCHAR, 'unknown'),
                   coalesce(policy_sales_channel::VARCHAR, 'unknown')]) AS segment
    FROM policyholders WHERE response IN (0, 1))
GROUP BY ALL
"""

CLASS_WEIGHTS = """
SELECT id, response AS label,
       if(response = 0, avg(response) OVER (), 1 - avg(response) OVER ()) AS weight
FROM policyholders WHERE response IN (0, 1)
"""
