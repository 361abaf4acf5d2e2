SELECT * FROM products WHERE item_nm IS DISTINCT FROM 'TICKET' AND prod_cd[2] IN ('0', 'M', 'N', 'O')
