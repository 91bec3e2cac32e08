SELECT p.part_id, t.ref_name AS part_type,
       CASE t.ref_name
           WHEN 'Aeris SIM' THEN 'Aeris'
           WHEN 'Eseye Embedded SIM' THEN 'Eseye'
           WHEN 'Wireless Logic Intelligent Solution SIM' THEN 'Intelligent'
           WHEN 'Vodafone SIM' THEN 'Vodafone'
           ELSE 'WL'
       END AS sim
FROM part_records p
JOIN registry_names t ON t.ref_table = 'part_type' AND t.ref_id = p.part_type_id
WHERE t.part_type_category = 32
