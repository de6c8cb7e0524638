SELECT product_category_name, count(*) AS products,
    CASE WHEN replace(product_category_name, '_', ' ') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(replace(product_category_name, '_', ' '), '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS category
FROM raw_products p WHERE product_category_name IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM raw_category_translation t WHERE t.product_category_name = p.product_category_name
    AND t.product_category_name_english IS NOT NULL)
GROUP BY product_category_name
