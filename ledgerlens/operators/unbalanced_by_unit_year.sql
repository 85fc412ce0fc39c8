-- Unbalanced journals, lines and exact line total per unit and year (cent rule).
WITH flagged_lines AS (
WITH kept AS (
  SELECT * FROM gl_lines
  WHERE GL_Journal_ID IS NOT NULL AND GL_Local_Amount IS NOT NULL
    AND (GL_Local_Amount <> 0 OR NOT isfinite(GL_Local_Amount))
), totals AS (
  SELECT GL_Journal_ID,
         bool_or(NOT isfinite(GL_Local_Amount)) AS nonfinite,
         sum(TRY_CAST(CASE WHEN NOT (NOT isfinite(GL_Local_Amount))
                       THEN GL_Local_Amount END AS DECIMAL(38, 6))) AS total
  FROM kept GROUP BY GL_Journal_ID
)
SELECT k.*
FROM kept k JOIN totals t ON k.GL_Journal_ID = t.GL_Journal_ID
WHERE t.nonfinite OR abs(t.total) >= 0.005
)
SELECT GL_Business_Unit_Code, GL_Fiscal_Year,
       count(DISTINCT GL_Journal_ID) AS Unbalanced_Journals,
       count(*) AS Unbalanced_Lines,
       CASE WHEN bool_or(NOT isfinite(GL_Local_Amount)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6)))
                      FILTER (WHERE isfinite(GL_Local_Amount)) AS DOUBLE) END AS Line_Amount_Total
FROM flagged_lines
GROUP BY GL_Business_Unit_Code, GL_Fiscal_Year
