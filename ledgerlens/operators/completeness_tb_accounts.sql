-- Trial-balance accounts only; missing amounts stay null but count as 0 in the difference.
WITH act AS (
  SELECT GL_Business_Unit_Code AS u, GL_Fiscal_Year AS y, GL_Account_Number AS a,
         coalesce(bool_or(NOT isfinite(GL_Local_Amount)), false) AS a_nan,
         sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6))) FILTER (WHERE isfinite(GL_Local_Amount)) AS a_sum,
         count(GL_Local_Amount) AS a_n
  FROM gl_lines GROUP BY 1, 2, 3
), bal AS (
  SELECT TB_Business_Unit_Code AS u, TB_Fiscal_Year AS y, TB_Account_Number AS a,
         coalesce(bool_or(NOT isfinite(TB_Amount_Opening_Balance)), false) AS o_nan,
         sum(TRY_CAST(TB_Amount_Opening_Balance AS DECIMAL(38, 6)))
             FILTER (WHERE isfinite(TB_Amount_Opening_Balance)) AS o_sum,
         count(TB_Amount_Opening_Balance) AS o_n,
         coalesce(bool_or(NOT isfinite(TB_Amount_Ending_Balance)), false) AS e_nan,
         sum(TRY_CAST(TB_Amount_Ending_Balance AS DECIMAL(38, 6)))
             FILTER (WHERE isfinite(TB_Amount_Ending_Balance)) AS e_sum,
         count(TB_Amount_Ending_Balance) AS e_n
  FROM tb_balances GROUP BY 1, 2, 3
), j AS (
  SELECT b.u AS k1, b.y AS k2, b.a AS k3,
         b.o_nan, CASE WHEN b.o_n > 0 THEN b.o_sum END AS o_sum, b.o_n,
         coalesce(g.a_nan, false) AS a_nan, CASE WHEN g.a_n > 0 THEN g.a_sum END AS a_sum, coalesce(g.a_n, 0) AS a_n,
         b.e_nan, CASE WHEN b.e_n > 0 THEN b.e_sum END AS e_sum, b.e_n
  FROM bal b LEFT JOIN act g ON g.u = b.u AND g.y = b.y AND g.a = b.a
)
SELECT k1 AS Business_Unit_Code, k2 AS Fiscal_Year, k3 AS Account_Number,
       CASE WHEN o_nan THEN 'NaN'::DOUBLE WHEN o_n > 0 THEN CAST(coalesce(o_sum, 0) AS DOUBLE) END AS Opening_Balance,
       CASE WHEN a_nan THEN 'NaN'::DOUBLE WHEN a_n > 0 THEN CAST(coalesce(a_sum, 0) AS DOUBLE) END AS Activity,
       CASE WHEN e_nan THEN 'NaN'::DOUBLE WHEN e_n > 0 THEN CAST(coalesce(e_sum, 0) AS DOUBLE) END AS Ending_Balance,
       CASE WHEN o_nan OR a_nan OR e_nan THEN 'NaN'::DOUBLE
            ELSE CAST(coalesce(o_sum, 0) + coalesce(a_sum, 0) - coalesce(e_sum, 0) AS DOUBLE) END AS Difference
FROM j
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
