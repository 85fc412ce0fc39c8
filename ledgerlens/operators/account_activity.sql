-- Exact ledger activity per business unit, fiscal year and account.
SELECT GL_Business_Unit_Code, GL_Fiscal_Year, GL_Account_Number,
       CASE WHEN bool_or(NOT isfinite(GL_Local_Amount)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6)))
                      FILTER (WHERE isfinite(GL_Local_Amount)) AS DOUBLE) END AS Activity
FROM gl_lines
GROUP BY GL_Business_Unit_Code, GL_Fiscal_Year, GL_Account_Number
