-- Lines that the raw ledgers and the prepared ledger don't hold equally often.
WITH raw AS (
    SELECT GL_Business_Unit_Code, GL_Doc_Number, GL_Fiscal_Year, GL_Line_Number, GL_Effective_Date, GL_Account_Number,
           GL_Local_Amount, GL_Journal_ID
    FROM (SELECT * FROM gl_lines UNION ALL BY NAME SELECT * EXCLUDE (GL_Source_System) FROM gl_extract)
), prepared AS (
    SELECT DISTINCT * REPLACE (trim(GL_Account_Number, ' ') AS GL_Account_Number,
                               GL_Business_Unit_Code || '-' || GL_Doc_Number || '-' || GL_Fiscal_Year AS GL_Journal_ID)
    FROM raw
    WHERE GL_Business_Unit_Code IS NOT NULL AND GL_Doc_Number IS NOT NULL AND GL_Fiscal_Year IS NOT NULL
      AND trim(GL_Account_Number, ' ') <> '' AND isfinite(GL_Local_Amount)
)
SELECT * EXCLUDE (side), count(*) FILTER (WHERE side = 0) AS Copies_Before, count(*) FILTER (WHERE side = 1) AS Copies_After
FROM (SELECT *, 0 AS side FROM raw UNION ALL SELECT *, 1 FROM prepared)
GROUP BY ALL
HAVING Copies_Before <> Copies_After
