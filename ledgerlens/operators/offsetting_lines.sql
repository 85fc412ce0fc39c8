-- Debits and credits of an account that cancel one to one, the first ones where a side has more.
WITH lines AS (
    SELECT *, TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6)) AS x,
           CASE WHEN regexp_full_match(GL_Effective_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN TRY_CAST(GL_Effective_Date AS DATE)
                WHEN regexp_full_match(GL_Effective_Date, '[0-9]{8}')
                    THEN TRY_CAST(GL_Effective_Date[1:4] || '-' || GL_Effective_Date[5:6] || '-' || GL_Effective_Date[7:8] AS DATE)
                WHEN regexp_full_match(GL_Effective_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN TRY_CAST(GL_Effective_Date[7:10] || '-' || GL_Effective_Date[4:5] || '-' || GL_Effective_Date[1:2] AS DATE)
           END AS d
    FROM gl_lines WHERE GL_Business_Unit_Code IS NOT NULL AND GL_Account_Number IS NOT NULL AND isfinite(GL_Local_Amount)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY GL_Business_Unit_Code, GL_Account_Number, x
                                 ORDER BY d NULLS LAST, GL_Journal_ID NULLS LAST, GL_Line_Number NULLS LAST) AS place,
           least(count(*) FILTER (WHERE x > 0) OVER same, count(*) FILTER (WHERE x < 0) OVER same) AS pairs
    FROM lines WHERE x <> 0
    WINDOW same AS (PARTITION BY GL_Business_Unit_Code, GL_Account_Number, abs(x))
)
SELECT GL_Business_Unit_Code, GL_Account_Number, d AS Posting_Date, GL_Journal_ID, GL_Line_Number, CAST(x AS DOUBLE) AS GL_Local_Amount
FROM ranked WHERE place <= pairs
