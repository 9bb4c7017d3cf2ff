-- Number of products rows.
SELECT CAST(count(*) AS BIGINT) AS n_docs FROM products
