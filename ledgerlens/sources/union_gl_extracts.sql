-- Main ledger and subsidiary extract in the GL contract, every row kept.
SELECT GL_Business_Unit_Code, GL_Doc_Number, GL_Fiscal_Year, GL_Line_Number, GL_Effective_Date, GL_Account_Number, GL_Local_Amount, GL_Journal_ID FROM gl_lines
UNION ALL
SELECT GL_Business_Unit_Code, GL_Doc_Number, GL_Fiscal_Year, GL_Line_Number, GL_Effective_Date, GL_Account_Number, GL_Local_Amount, GL_Journal_ID FROM gl_extract
