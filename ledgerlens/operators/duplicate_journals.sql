-- Journals with the same lines by unit, account and amount; lines loaded twice count once.
WITH lines AS (
    SELECT DISTINCT * FROM gl_lines
    WHERE GL_Journal_ID IS NOT NULL AND GL_Local_Amount IS NOT NULL AND (NOT isfinite(GL_Local_Amount) OR GL_Local_Amount <> 0)
), contents AS (
    SELECT GL_Journal_ID, count(*) AS n,
           list_sort(list([coalesce('=' || GL_Business_Unit_Code, ''), coalesce('=' || GL_Account_Number, ''),
                           CASE WHEN isfinite(GL_Local_Amount) THEN CAST(CAST(GL_Local_Amount AS DECIMAL(38, 6)) AS VARCHAR)
                                ELSE CAST(GL_Local_Amount AS VARCHAR) END])) AS content
    FROM lines GROUP BY GL_Journal_ID
), twins AS (
    SELECT content, min(GL_Journal_ID) AS First_Journal_ID, count(*) AS Journal_Count
    FROM contents GROUP BY content HAVING count(*) > 1
)
SELECT GL_Journal_ID, First_Journal_ID, Journal_Count, n AS Line_Count FROM contents JOIN twins USING (content)
