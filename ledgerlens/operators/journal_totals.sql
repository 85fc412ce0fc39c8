-- Exact net amount and line count per journal over its non-zero lines.
SELECT GL_Journal_ID,
       CASE WHEN bool_or(NOT isfinite(GL_Local_Amount)) THEN 'NaN'::DOUBLE
            ELSE CAST(sum(TRY_CAST(GL_Local_Amount AS DECIMAL(38, 6))
                          ) FILTER (WHERE isfinite(GL_Local_Amount)) AS DOUBLE) END AS Journal_Total,
       count(*) AS Line_Count
FROM gl_lines
WHERE GL_Journal_ID IS NOT NULL AND GL_Local_Amount IS NOT NULL AND GL_Local_Amount <> 0
GROUP BY GL_Journal_ID
