WITH spellings AS (
    SELECT table_name, column_name, label, trim(regexp_replace(lower(strip_accents(label)), ' +', ' ', 'g')) AS folded,
           count(*) AS row_count
    FROM (UNPIVOT (SELECT table_name, source, series, country, flow FROM (${fact_rows}))
          ON source, series, country, flow INTO NAME column_name VALUE label)
    GROUP BY ALL
)
SELECT *, first(label) OVER (family ORDER BY row_count DESC, label) AS usual_label
FROM spellings
WINDOW family AS (PARTITION BY table_name, column_name, folded)
QUALIFY count(*) OVER family > 1
