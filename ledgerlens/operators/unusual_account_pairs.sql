-- Pairs of debited and credited accounts that only one journal combines.
WITH sides AS (
    SELECT GL_Journal_ID AS j, GL_Account_Number AS a, GL_Local_Amount > 0 AS debit,
           CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6))) AS DOUBLE) AS total
    FROM gl_lines
    WHERE GL_Journal_ID IS NOT NULL AND GL_Account_Number IS NOT NULL AND isfinite(GL_Local_Amount) AND GL_Local_Amount <> 0
    GROUP BY ALL
)
SELECT d.a AS Debit_Account, c.a AS Credit_Account, min(j) AS GL_Journal_ID, min(d.total) AS Debit_Total, min(c.total) AS Credit_Total
FROM (FROM sides WHERE debit) d JOIN (FROM sides WHERE NOT debit) c USING (j)
GROUP BY d.a, c.a
HAVING count(*) = 1
