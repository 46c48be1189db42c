-- Five equal-width bins of the declared stars of the 'restaurants' records.
WITH v AS (SELECT x FROM (SELECT stars AS x FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b WHERE regexp_matches(categories, 'restaurants', 'i')) q WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT min(x) AS a0, max(x) AS b0 FROM v),
e AS (SELECT CASE WHEN a0 = b0 THEN a0 - 0.5 ELSE a0 END AS a, CASE WHEN a0 = b0 THEN b0 + 0.5 ELSE b0 END AS b FROM r WHERE a0 IS NOT NULL),
p AS (SELECT a, (b - a) / 5.0 AS w FROM e),
i AS (SELECT x, a, w, CAST(floor((x - a) / w) AS BIGINT) AS i0 FROM v CROSS JOIN p),
j AS (SELECT CASE WHEN x < a + CAST(i0 AS DOUBLE) * w THEN i0 - 1 WHEN x >= a + CAST(i0 + 1 AS DOUBLE) * w THEN i0 + 1 ELSE i0 END AS i1 FROM i),
c AS (SELECT least(greatest(i1, 0), 5 - 1) AS bin, count(*) AS n FROM j GROUP BY 1),
bins AS (SELECT range AS bin FROM range(5))
SELECT bins.bin, a + CAST(bins.bin AS DOUBLE) * w AS lo, a + CAST(bins.bin + 1 AS DOUBLE) * w AS hi, coalesce(c.n, 0) AS n
FROM bins CROSS JOIN p LEFT JOIN c ON c.bin = bins.bin
ORDER BY bins.bin
