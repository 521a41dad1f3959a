WITH numbers AS (
    SELECT raw_finding_id, raw_load_time,
           CASE WHEN regexp_full_match(issue_priority, '-?\d{1,9}(\.\d{1,6})?')
                THEN try_cast(issue_priority AS DECIMAL(25, 6))
           END AS n,
           (abs(n) * 1000000)::BIGINT::VARCHAR AS millionths,
           (left(millionths || '000', 4)::INT + 5) // 10 AS leading_digits,
           (abs(round(n, 2)) * 100)::BIGINT AS cents,
           format('${:,}.{:02d}', cents // 100, cents % 100) AS dollars
    FROM raw_findings
)
SELECT raw_finding_id, round(n, 2)::VARCHAR AS as_number,
       if(round(n, 2) < 0, '(' || dollars || ')', dollars) AS as_currency,
       round(n * 100, 2)::VARCHAR || '%' AS as_percentage,
       if(n = 0, '0.00E+00', printf(
           '%.2fE%+03d',
           sign(n) * if(leading_digits = 1000, 100, leading_digits) / 100,
           length(millionths) - 7 + (leading_digits = 1000)::INT
       )) AS as_scientific,
       strftime(raw_load_time, '%m-%d-%y') AS as_short_date,
       strftime(raw_load_time, '%-H:%M') AS as_short_time,
       strftime(raw_load_time, '%-H:%M:%S') AS as_long_time,
       strftime(raw_load_time, '%-m/%-d/%y %-H:%M') AS as_date_time
FROM numbers
