-- Each account's difference, and how much of it repeated rows explain.
WITH gl AS (
    SELECT *, GL_Business_Unit_Code AS u, GL_Fiscal_Year AS y, trim(GL_Account_Number, ' ') AS a, GL_Local_Amount AS x,
           row_number() OVER (PARTITION BY GL_Business_Unit_Code, GL_Doc_Number, GL_Fiscal_Year, GL_Line_Number,
               GL_Effective_Date, GL_Account_Number, GL_Local_Amount, GL_Journal_ID) > 1 AS extra
    FROM gl_lines
), tb AS (
    SELECT TB_Business_Unit_Code AS u, TB_Fiscal_Year AS y, trim(TB_Account_Number, ' ') AS a,
           TB_Amount_Opening_Balance AS o, TB_Amount_Ending_Balance AS e,
           row_number() OVER (PARTITION BY TB_Business_Unit_Code, TB_Fiscal_Year, TB_Account_Number,
               TB_Amount_Opening_Balance, TB_Amount_Ending_Balance) > 1 AS extra
    FROM tb_balances
), parts AS (
    SELECT u, y, a, false AS listed, x AS value, 1 AS sign, extra AS line, false AS balance FROM gl
    UNION ALL SELECT u, y, a, true, o, 1, false, extra FROM tb
    UNION ALL SELECT u, y, a, true, e, -1, false, extra FROM tb
), sums AS (
    SELECT u, y, a, bool_or(listed) AS listed,
           coalesce(sum(sign * TRY_CAST(value AS DECIMAL(38, 6))) FILTER (WHERE isfinite(value)), 0) AS d,
           coalesce(sum(sign * TRY_CAST(value AS DECIMAL(38, 6))) FILTER (WHERE isfinite(value) AND line), 0) AS l,
           coalesce(sum(sign * TRY_CAST(value AS DECIMAL(38, 6))) FILTER (WHERE isfinite(value) AND balance), 0) AS b,
           coalesce(bool_or(NOT isfinite(value)), false) AS d_nan,
           coalesce(bool_or(NOT isfinite(value) AND line), false) AS l_nan,
           coalesce(bool_or(NOT isfinite(value) AND balance), false) AS b_nan
    FROM parts WHERE u IS NOT NULL AND y IS NOT NULL AND a IS NOT NULL GROUP BY u, y, a
)
SELECT u AS Business_Unit_Code, y AS Fiscal_Year, a AS Account_Number, listed AS In_Trial_Balance,
       CASE WHEN d_nan THEN 'NaN'::DOUBLE ELSE CAST(d AS DOUBLE) END AS Difference,
       CASE WHEN l_nan THEN 'NaN'::DOUBLE ELSE CAST(l AS DOUBLE) END AS Repeated_Lines,
       CASE WHEN b_nan THEN 'NaN'::DOUBLE ELSE CAST(b AS DOUBLE) END AS Repeated_Balances,
       CASE WHEN d_nan OR l_nan OR b_nan THEN 'NaN'::DOUBLE ELSE CAST(d - l - b AS DOUBLE) END AS Unexplained
FROM sums
WHERE d_nan OR l_nan OR b_nan OR d <> 0 OR l <> 0 OR b <> 0
