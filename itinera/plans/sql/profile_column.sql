-- Each distinct inception value with its row count.
SELECT inception AS value, COUNT(*) AS n FROM wiki_raw GROUP BY inception
