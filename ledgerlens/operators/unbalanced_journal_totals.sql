-- Journals flagged by the cent rule, with their exact total and line count.
WITH kept AS (
  SELECT * FROM gl_lines
  WHERE GL_Journal_ID IS NOT NULL AND GL_Local_Amount IS NOT NULL
    AND (GL_Local_Amount <> 0 OR NOT isfinite(GL_Local_Amount))
), totals AS (
  SELECT GL_Journal_ID,
         bool_or(NOT isfinite(GL_Local_Amount)) AS has_nan,
         sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6))) FILTER (WHERE isfinite(GL_Local_Amount)) AS total,
         count(*) AS Line_Count
  FROM kept GROUP BY GL_Journal_ID
)
SELECT GL_Journal_ID,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE CAST(total AS DOUBLE) END AS Journal_Total,
       Line_Count
FROM totals
WHERE has_nan OR abs(total) >= 0.005
