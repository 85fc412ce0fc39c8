-- Opening balance of each account against its ending balance of the year before.
WITH rows_ AS (
    SELECT TB_Business_Unit_Code AS unit, CAST(TB_Fiscal_Year AS INTEGER) AS year, TB_Account_Number AS account,
           TB_Amount_Opening_Balance AS opening, TB_Amount_Ending_Balance AS ending
    FROM tb_balances
    WHERE TB_Business_Unit_Code IS NOT NULL AND TB_Account_Number IS NOT NULL
      AND regexp_full_match(TB_Fiscal_Year, '[0-9]{4}')
), sides AS (
    SELECT unit, year, account, opening, NULL AS prior FROM rows_
    UNION ALL SELECT unit, year + 1, account, NULL, ending FROM rows_
), years AS (
    SELECT DISTINCT a.unit, a.year FROM rows_ a JOIN rows_ b ON a.unit = b.unit AND a.year = b.year + 1
), sums AS (
    SELECT unit, year, account,
           bool_or(NOT isfinite(opening)) AS opening_nan, bool_or(NOT isfinite(prior)) AS prior_nan,
           coalesce(sum(TRY_CAST(opening AS DECIMAL(38, 6))) FILTER (WHERE isfinite(opening)), 0) AS opening,
           coalesce(sum(TRY_CAST(prior AS DECIMAL(38, 6))) FILTER (WHERE isfinite(prior)), 0) AS prior
    FROM sides SEMI JOIN years USING (unit, year)
    GROUP BY unit, year, account
)
SELECT unit AS Business_Unit_Code, printf('%04d', year) AS Fiscal_Year, account AS Account_Number,
       CASE WHEN prior_nan THEN 'NaN'::DOUBLE ELSE CAST(prior AS DOUBLE) END AS Prior_Ending_Balance,
       CASE WHEN opening_nan THEN 'NaN'::DOUBLE ELSE CAST(opening AS DOUBLE) END AS Opening_Balance,
       CASE WHEN prior_nan OR opening_nan THEN 'NaN'::DOUBLE ELSE CAST(opening - prior AS DOUBLE) END AS Difference
FROM sums
