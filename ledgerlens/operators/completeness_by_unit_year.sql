-- The completeness report summarised per unit and year.
WITH report AS (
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
         coalesce(b.o_nan, false) AS o_nan, coalesce(b.o_sum, 0) AS o_sum,
         coalesce(g.a_nan, false) AS a_nan, coalesce(g.a_sum, 0) AS a_sum,
         coalesce(b.e_nan, false) AS e_nan, coalesce(b.e_sum, 0) AS e_sum
  FROM act g FULL OUTER JOIN bal b ON g.u = b.u AND g.y = b.y AND g.a = b.a
)
SELECT k1 AS Business_Unit_Code, k2 AS Fiscal_Year, k3 AS Account_Number,
       CASE WHEN o_nan THEN 'NaN'::DOUBLE ELSE CAST(o_sum AS DOUBLE) END AS Opening_Balance,
       CASE WHEN a_nan THEN 'NaN'::DOUBLE ELSE CAST(a_sum AS DOUBLE) END AS Activity,
       CASE WHEN e_nan THEN 'NaN'::DOUBLE ELSE CAST(e_sum AS DOUBLE) END AS Ending_Balance,
       CASE WHEN o_nan OR a_nan OR e_nan THEN 'NaN'::DOUBLE
            ELSE CAST(o_sum + a_sum - e_sum AS DOUBLE) END AS Difference
FROM j
)
SELECT Business_Unit_Code, Fiscal_Year,
       count(*) AS Accounts,
       count(*) FILTER (WHERE Difference <> 0 OR NOT isfinite(Difference)) AS Accounts_With_Difference,
       CASE WHEN bool_or(NOT isfinite(Difference)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(Difference AS DECIMAL(38, 6)))
                      FILTER (WHERE isfinite(Difference)) AS DOUBLE) END AS Difference_Total
FROM report
GROUP BY Business_Unit_Code, Fiscal_Year
