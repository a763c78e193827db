SELECT * FROM fact_product_sales
