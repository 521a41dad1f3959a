SELECT severity, bin_no, if(bin_no = 0, NULL, (bin_no - 1) * 30) AS bin_from,
       if(bin_no = 7, NULL, bin_no * 30) AS bin_to, count(*) AS issues, sum(span)::BIGINT AS total_days
FROM (SELECT *, if(span < 0, 0, least(span // 30 + 1, 7)) AS bin_no FROM @production_issues)
WHERE span IS NOT NULL
GROUP BY severity, bin_no
