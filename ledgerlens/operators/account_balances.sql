-- Exact opening and ending balance per trial-balance key.
SELECT TB_Business_Unit_Code, TB_Fiscal_Year, TB_Account_Number,
       CASE WHEN bool_or(NOT isfinite(TB_Amount_Opening_Balance)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(TB_Amount_Opening_Balance AS DECIMAL(38, 6)))
                      FILTER (WHERE isfinite(TB_Amount_Opening_Balance)) AS DOUBLE) END AS Opening_Balance,
       CASE WHEN bool_or(NOT isfinite(TB_Amount_Ending_Balance)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(TB_Amount_Ending_Balance AS DECIMAL(38, 6)))
                      FILTER (WHERE isfinite(TB_Amount_Ending_Balance)) AS DOUBLE) END AS Ending_Balance
FROM tb_balances
GROUP BY TB_Business_Unit_Code, TB_Fiscal_Year, TB_Account_Number
