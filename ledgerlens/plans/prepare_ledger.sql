-- Usable lines of both ledgers with trimmed accounts and rebuilt journal ids, each once.
SELECT DISTINCT GL_Business_Unit_Code, GL_Doc_Number, GL_Fiscal_Year, GL_Line_Number, GL_Effective_Date,
       trim(GL_Account_Number, ' ') AS GL_Account_Number, GL_Local_Amount,
       GL_Business_Unit_Code || '-' || GL_Doc_Number || '-' || GL_Fiscal_Year AS GL_Journal_ID
FROM (SELECT * FROM gl_lines UNION ALL BY NAME SELECT * EXCLUDE (GL_Source_System) FROM gl_extract)
WHERE GL_Business_Unit_Code IS NOT NULL AND GL_Doc_Number IS NOT NULL AND GL_Fiscal_Year IS NOT NULL
  AND trim(GL_Account_Number, ' ') <> '' AND isfinite(GL_Local_Amount)
