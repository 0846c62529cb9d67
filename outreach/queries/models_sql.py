"""DuckDB reference SQL for the expected engagement projection on the sample extract."""

from outreach.queries.rules_sql import DIGITAL, LOG

ENGAGEMENT_PROJECTION = f"""
WITH RECURSIVE busy AS (
    SELECT id, (year(received_at) - 2026) * 4 + quarter(received_at) - 1 AS q,
           if(bool_or(is_read = 1), 'reading', 'ignoring') AS state
    FROM {LOG} WHERE {DIGITAL} AND id IS NOT NULL AND received_at < DATE '2026-04-01'
    GROUP BY 1, 2),
timeline AS (
    SELECT id, q, coalesce(state, 'idle') AS state
    FROM (SELECT id, unnest(generate_series(min(q), 0)) AS q FROM busy GROUP BY id)
    LEFT JOIN busy USING (id, q)),
states AS (SELECT unnest(['reading', 'ignoring', 'idle']) AS state),
moves AS (SELECT a.state, b.state AS target, count(*) AS n
          FROM timeline a JOIN timeline b ON b.id = a.id AND b.q = a.q + 1 GROUP BY ALL),
chances AS (
    SELECT state, target, coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY state),
                                   (state = target)::INT) AS chance
    FROM (SELECT state, unnest(['reading', 'ignoring', 'idle']) AS target FROM states)
    LEFT JOIN moves USING (state, target)),
projected AS (
    SELECT 0 AS quarters_ahead, state, count(id)::DOUBLE AS recipients
    FROM states LEFT JOIN (FROM timeline WHERE q = 0) USING (state) GROUP BY state
    UNION ALL
    SELECT quarters_ahead + 1, target, sum(recipients * chance)
    FROM projected JOIN chances USING (state) WHERE quarters_ahead < 8 GROUP BY 1, 2)
SELECT * FROM projected"""
