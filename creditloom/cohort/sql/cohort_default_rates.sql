-- Size, lending and default rate per vintage and product, with subtotals.
-- uses: development_base
SELECT coalesce(year || 'Q' || quarter, year::VARCHAR, 'ALL') AS vintage,
       coalesce(product_id::VARCHAR, 'ALL') AS product,
       count(*) AS n_loans, count(DISTINCT borrower_id) AS n_borrowers, sum(def_ind)::BIGINT AS n_default,
       avg(def_ind) AS default_rate, sum(lent) AS total_amount, sum(lent * def_ind) AS defaulted_amount
FROM (SELECT *, year(created_at) AS year, quarter(created_at) AS quarter, if(NOT isnan(amount), amount, 0) AS lent
      FROM development_base)
GROUP BY ROLLUP (year, quarter), ROLLUP (product_id)
HAVING count(*) > 0
