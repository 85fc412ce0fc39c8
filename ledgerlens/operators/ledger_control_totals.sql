-- Lines, distinct journals, exact debits, credits and net per unit and year.
SELECT GL_Business_Unit_Code, GL_Fiscal_Year,
       count(*) AS Line_Count,
       count(DISTINCT GL_Journal_ID) AS Journal_Count,
       coalesce(CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6)))
                FILTER (WHERE isfinite(GL_Local_Amount) AND GL_Local_Amount > 0) AS DOUBLE), 0) AS Debit_Total,
       coalesce(CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6)))
                FILTER (WHERE isfinite(GL_Local_Amount) AND GL_Local_Amount < 0) AS DOUBLE), 0) AS Credit_Total,
       CASE WHEN bool_or(NOT isfinite(GL_Local_Amount)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6)))
                      FILTER (WHERE isfinite(GL_Local_Amount)) AS DOUBLE) END AS Net_Total
FROM gl_lines
GROUP BY GL_Business_Unit_Code, GL_Fiscal_Year
