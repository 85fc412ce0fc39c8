-- Lines above a thousand times the lower median of their account's absolute amounts.
WITH lines AS (
    SELECT *, abs(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6))) AS size
    FROM gl_lines WHERE GL_Account_Number IS NOT NULL AND isfinite(GL_Local_Amount)
), medians AS (
    SELECT GL_Account_Number, quantile_disc(size, 0.5) AS median FROM lines WHERE size > 0 GROUP BY ALL
)
SELECT GL_Journal_ID, GL_Line_Number, GL_Effective_Date, GL_Account_Number, GL_Local_Amount, CAST(median AS DOUBLE) AS Account_Median
FROM lines JOIN medians USING (GL_Account_Number)
WHERE size > median * 1000
