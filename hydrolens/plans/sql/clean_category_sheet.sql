-- Category sheet with descriptions filled down; rows without category or description dropped.
SELECT row_no, category, description FROM (
  SELECT row_no, category, last_value(description IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS description
  FROM category_sheet
) WHERE category IS NOT NULL AND description IS NOT NULL
