-- Every account of either side, keys from the trial balance only, null and NaN amounts as 0.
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
         CASE WHEN coalesce(b.o_nan, false) THEN 0 ELSE coalesce(b.o_sum, 0) END AS o,
         CASE WHEN coalesce(g.a_nan, false) THEN 0 ELSE coalesce(g.a_sum, 0) END AS a,
         CASE WHEN coalesce(b.e_nan, false) THEN 0 ELSE coalesce(b.e_sum, 0) END AS e
  FROM act g FULL OUTER JOIN bal b ON g.u = b.u AND g.y = b.y AND g.a = b.a
)
SELECT k1 AS Business_Unit_Code, k2 AS Fiscal_Year, k3 AS Account_Number,
       CAST(o AS DOUBLE) AS Opening_Balance, CAST(a AS DOUBLE) AS Activity,
       CAST(e AS DOUBLE) AS Ending_Balance, CAST(o + a - e AS DOUBLE) AS Difference
FROM j
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
