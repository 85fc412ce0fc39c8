-- Three re-keyed copies of the seed ledger, years '0000' to '0002'.
WITH scaled_gl AS (
  SELECT g.GL_Business_Unit_Code, g.GL_Doc_Number, printf('%04d', s.i) AS GL_Fiscal_Year,
         g.GL_Line_Number, g.GL_Effective_Date, g.GL_Account_Number, g.GL_Local_Amount,
         g.GL_Business_Unit_Code || '-' || g.GL_Doc_Number || '-' || printf('%04d', s.i) AS GL_Journal_ID
  FROM gl_seed g CROSS JOIN (SELECT range AS i FROM range(3)) s
)
SELECT * FROM scaled_gl
