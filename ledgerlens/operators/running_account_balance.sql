-- Balance of every account after each posting date; lines without a date come last.
WITH lines AS (
    SELECT GL_Business_Unit_Code AS u, GL_Fiscal_Year AS y, GL_Account_Number AS a, GL_Local_Amount AS x,
           CASE WHEN regexp_full_match(GL_Effective_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN TRY_CAST(GL_Effective_Date AS DATE)
                WHEN regexp_full_match(GL_Effective_Date, '[0-9]{8}')
                    THEN TRY_CAST(GL_Effective_Date[1:4] || '-' || GL_Effective_Date[5:6] || '-' || GL_Effective_Date[7:8] AS DATE)
                WHEN regexp_full_match(GL_Effective_Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN TRY_CAST(GL_Effective_Date[7:10] || '-' || GL_Effective_Date[4:5] || '-' || GL_Effective_Date[1:2] AS DATE)
           END AS d
    FROM gl_lines WHERE GL_Local_Amount IS NOT NULL
), days AS (
    SELECT u, y, a, d, bool_or(NOT isfinite(x)) AS bad,
           coalesce(sum(TRY_CAST(x AS DECIMAL(38, 6))) FILTER (WHERE isfinite(x)), 0) AS total
    FROM lines GROUP BY ALL
), opening AS (
    SELECT TB_Business_Unit_Code AS u, TB_Fiscal_Year AS y, TB_Account_Number AS a,
           bool_or(NOT isfinite(TB_Amount_Opening_Balance)) AS bad_start,
           sum(TRY_CAST(TB_Amount_Opening_Balance AS DECIMAL(38, 6))) FILTER (WHERE isfinite(TB_Amount_Opening_Balance)) AS start
    FROM tb_balances GROUP BY ALL
)
SELECT u AS Business_Unit_Code, y AS Fiscal_Year, a AS Account_Number, d AS Posting_Date,
       CASE WHEN bad THEN 'NaN'::DOUBLE ELSE CAST(total AS DOUBLE) END AS Day_Total,
       CASE WHEN coalesce(bad_start, false) OR bool_or(bad) OVER so_far THEN 'NaN'::DOUBLE
            ELSE CAST(coalesce(start, 0) + sum(total) OVER so_far AS DOUBLE) END AS Balance
FROM days LEFT JOIN opening USING (u, y, a)
WINDOW so_far AS (PARTITION BY u, y, a ORDER BY d NULLS LAST)
