-- Journals with lines dated after the latest known end of their fiscal year.
WITH year_ends AS (
    SELECT FC_Business_Unit_Code AS unit, FC_Fiscal_Year AS year, max(FC_End_Date) AS year_end
    FROM fiscal_calendar GROUP BY ALL
), dated AS (
    SELECT GL_Journal_ID, GL_Business_Unit_Code AS unit, GL_Fiscal_Year AS year,
           CASE WHEN regexp_full_match(GL_Effective_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN TRY_CAST(GL_Effective_Date AS DATE)
                WHEN regexp_full_match(GL_Effective_Date, '[0-9]{8}')
                    THEN TRY_CAST(GL_Effective_Date[1:4] || '-' || GL_Effective_Date[5:6] || '-' || GL_Effective_Date[7:8] AS DATE)
                WHEN regexp_full_match(GL_Effective_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN TRY_CAST(GL_Effective_Date[7:10] || '-' || GL_Effective_Date[4:5] || '-' || GL_Effective_Date[1:2] AS DATE)
           END AS posted
    FROM gl_lines
    WHERE GL_Journal_ID IS NOT NULL AND GL_Local_Amount IS NOT NULL AND (NOT isfinite(GL_Local_Amount) OR GL_Local_Amount <> 0)
)
SELECT GL_Journal_ID, count(*) AS Late_Lines, max(posted) AS Latest_Date,
       CAST(max(posted - year_end) AS INTEGER) AS Days_Late
FROM dated JOIN year_ends USING (unit, year)
WHERE posted > year_end
GROUP BY GL_Journal_ID
