-- Lines whose journal id is not unit-document-year (null-safe comparison).
SELECT *, GL_Business_Unit_Code || '-' || GL_Doc_Number || '-' || GL_Fiscal_Year AS Expected_Journal_ID
FROM gl_lines
WHERE GL_Journal_ID IS DISTINCT FROM (GL_Business_Unit_Code || '-' || GL_Doc_Number || '-' || GL_Fiscal_Year)
