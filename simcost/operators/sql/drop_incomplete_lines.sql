SELECT * FROM vodafone_lines WHERE product IS NOT NULL AND imsi IS NOT NULL AND usage_type_desc IS NOT NULL
