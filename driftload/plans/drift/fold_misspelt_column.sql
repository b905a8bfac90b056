SELECT * EXCLUDE (satisfactionscoe)
         REPLACE (coalesce(satisfactionscore, satisfactionscoe) AS satisfactionscore)
FROM employees
