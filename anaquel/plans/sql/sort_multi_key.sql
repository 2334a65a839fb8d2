SELECT row_no,
       row_number() OVER (ORDER BY kind, group_code, class_code, family_code, item_no, row_no)
           AS sort_no,
       kind, group_code, class_code, family_code, item_no
FROM catalog_rows
