-- Every trial-balance row in the TB contract's column order.
SELECT TB_Business_Unit_Code, TB_Fiscal_Year, TB_Account_Number, TB_Amount_Opening_Balance, TB_Amount_Ending_Balance
FROM tb_balances
