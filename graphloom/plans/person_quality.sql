SELECT * FROM (SELECT person_id, name, age,
  CASE WHEN name IS NULL THEN 'null_name' WHEN name <> trim(name, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) THEN 'padded_name'
       WHEN age IS NULL THEN 'null_age' WHEN age < 0 OR age > 130 THEN 'age_out_of_range' END AS issue
  FROM persons) WHERE issue IS NOT NULL
