-- What the alias list makes of each holder name. SQL can't open workbooks, so it needs workbook_register as a table.
WITH listed AS (
    SELECT borrower_name, coalesce(list(DISTINCT id) FILTER (id != 9999999), []) AS ids FROM aliases GROUP BY ALL
), holders AS (
    SELECT borrower_name, count(*) AS n_files,
           CASE WHEN ids IS NULL THEN 'unlisted' WHEN len(ids) = 0 THEN 'placeholder'
                WHEN len(ids) = 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome,
           if(len(ids) = 1, ids[1], NULL) AS borrower_id
    FROM workbook_register LEFT JOIN listed USING (borrower_name)
    WHERE status = 'ok' AND borrower_name IS NOT NULL
    GROUP BY borrower_name, ids
)
SELECT holders.*, company_name FROM holders LEFT JOIN members ON members.id = borrower_id
