SELECT row_no,
       group_code || class_code || family_code AS family_prefix,
       family_prefix || item_no AS item_code,
       item_code || ' - ' || item_name AS item_label
FROM catalog_rows
