-- uses: csv_catalog_scan
SELECT row_no, file_name, group_code || class_code || family_code || item_no AS item_code
FROM csv_catalog_scan
