-- Three copies of the seed trial balance, years '0000' to '0002'.
WITH scaled_tb AS (
  SELECT t.TB_Business_Unit_Code, printf('%04d', s.i) AS TB_Fiscal_Year, t.TB_Account_Number,
         t.TB_Amount_Opening_Balance, t.TB_Amount_Ending_Balance
  FROM tb_seed t CROSS JOIN (SELECT range AS i FROM range(3)) s
)
SELECT * FROM scaled_tb
