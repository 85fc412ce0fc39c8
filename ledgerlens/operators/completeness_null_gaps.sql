-- Every account of either side with nothing filled in; a one-sided account has a null difference.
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
  SELECT coalesce(b.u, g.u) AS k1, coalesce(b.y, g.y) AS k2, coalesce(b.a, g.a) AS k3,
         b.o_nan, b.o_sum, coalesce(b.o_n, 0) AS o_n,
         g.a_nan, g.a_sum, coalesce(g.a_n, 0) AS a_n,
         b.e_nan, b.e_sum, coalesce(b.e_n, 0) AS e_n
  FROM act g FULL OUTER JOIN bal b ON g.u = b.u AND g.y = b.y AND g.a = b.a
), v AS (
  SELECT k1, k2, k3,
         CASE WHEN o_nan THEN 'NaN'::DOUBLE WHEN o_n > 0 THEN CAST(coalesce(o_sum, 0) AS DOUBLE) END AS o,
         CASE WHEN a_nan THEN 'NaN'::DOUBLE WHEN a_n > 0 THEN CAST(coalesce(a_sum, 0) AS DOUBLE) END AS a,
         CASE WHEN e_nan THEN 'NaN'::DOUBLE WHEN e_n > 0 THEN CAST(coalesce(e_sum, 0) AS DOUBLE) END AS e,
         coalesce(o_nan OR a_nan OR e_nan, false) AS any_nan,
         coalesce(o_sum, 0) + coalesce(a_sum, 0) - coalesce(e_sum, 0) AS d
  FROM j
)
SELECT k1 AS Business_Unit_Code, k2 AS Fiscal_Year, k3 AS Account_Number,
       o AS Opening_Balance, a AS Activity, e AS Ending_Balance,
       CASE WHEN o IS NULL OR a IS NULL OR e IS NULL THEN NULL
            WHEN any_nan THEN 'NaN'::DOUBLE ELSE CAST(d AS DOUBLE) END AS Difference
FROM v
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
