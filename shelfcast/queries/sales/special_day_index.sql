WITH totals AS ($day_totals),
baselines AS (
    SELECT t.*, sum(other.sold) // count(*) AS baseline
    FROM totals t
    JOIN totals other ON other.branch_id = t.branch_id AND other.product_id = t.product_id
                     AND isodow(other.sale_date) = isodow(t.sale_date) AND other.sale_date <> t.sale_date
    GROUP BY ALL
)
SELECT product_id, sale_date, count(*) AS branch_count, sum(sold)::BIGINT AS actual_units,
       sum(baseline)::BIGINT AS baseline_units,
       if(baseline_units > 0, actual_units / baseline_units, NULL) AS sales_index
FROM baselines GROUP BY product_id, sale_date
