SELECT usr_id AS user_id, gender, age,
       tier_a || ' | ' || tier_b || ' | ' || tier_c || ' | ' || tier_d || ' | ' || tier_e || ' | ' || tier_f AS grade,
       coalesce(age < 60, false) AS under_60
FROM members WHERE age IS DISTINCT FROM 2022
