-- Each ticker's latest 30 labelled bars.
SELECT * FROM (${labelled_trends}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 30
