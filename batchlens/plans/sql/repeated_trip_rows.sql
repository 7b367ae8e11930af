-- Trip rows occurring more than once, with their copy count.
SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) > 1
