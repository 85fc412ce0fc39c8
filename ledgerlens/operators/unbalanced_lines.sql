-- Lines of journals whose exact total is at least half a cent away from zero.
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
SELECT k.GL_Journal_ID, k.GL_Line_Number, k.GL_Effective_Date, k.GL_Account_Number, k.GL_Local_Amount
FROM kept k JOIN totals t ON k.GL_Journal_ID = t.GL_Journal_ID
WHERE t.nonfinite OR abs(t.total) >= 0.005
ORDER BY k.GL_Journal_ID, k.GL_Line_Number
