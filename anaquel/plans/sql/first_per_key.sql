SELECT class_name, min(class_id) AS class_id
FROM item_class
WHERE class_name IS NOT NULL
GROUP BY class_name
