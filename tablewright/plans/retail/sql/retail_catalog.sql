-- uses: current_products
WITH newest AS (
    SELECT * FROM current_products JOIN (SELECT unnest(taxonomy) FROM lookups)
    ON brand = prod_cd[1] AND item_code = prod_cd[7:8]
    WHERE COLUMNS(['prod_nm', 'brnd_nm', 'gender', 'category_s', 'detail', 'item_name']) IS NOT NULL
    QUALIFY reg_dt = max(reg_dt) OVER (PARTITION BY prod_cd, prod_nm, brnd_nm, gender, category_s, detail, item_name)
)
SELECT DISTINCT prod_nm AS item_id, detail,
       array_to_string(list_sort(list_distinct(string_split(
           replace(replace(replace(item_name, ' / ', '|'), '/', '|'), '  ', ' '), '|'))), '|') AS detail_l2,
       array_to_string(list_sort(list_distinct(string_split(translate(category_s, ',/', '||'), '|'))), '|')
           AS detail_l3,
       gender, brnd_nm, mall_sale_prc AS price
FROM newest WHERE mall_sale_prc IS NOT NULL
