-- Each KPI and period over all cells, and over those outside the excluded channels.
national AS (
    SELECT kpi, period_name, cell_count,
           CASE kpi WHEN 'stock' THEN num WHEN 'mix_quality' THEN 1 - num / den
                    ELSE num / den END AS national_value,
           CASE kpi WHEN 'stock' THEN kept_num WHEN 'mix_quality' THEN 1 - kept_num / kept_den
                    ELSE kept_num / kept_den END AS value_excluding
    FROM (
        SELECT kpi, period_name, count(kept) AS cell_count,
               sum(num)::DOUBLE AS num, nullif(sum(den), 0)::DOUBLE AS den,
               (sum(num) FILTER (kept))::DOUBLE AS kept_num,
               nullif(sum(den) FILTER (kept), 0)::DOUBLE AS kept_den
        FROM periods LEFT JOIN (
            SELECT *, town IS NULL
                   OR town NOT IN (SELECT town FROM listed WHERE list_name = 'national_exclude') AS kept
            FROM period_cells
        ) USING (kpi, period_name)
        GROUP BY ALL
    )
)
