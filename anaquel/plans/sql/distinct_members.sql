SELECT DISTINCT group_code, group_name, kind, item_kind FROM catalog_rows
