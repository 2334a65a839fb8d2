SELECT row_no, coalesce(group_code, '') AS group_code, coalesce(group_name, '') AS group_name,
       coalesce(kind, '') AS kind, coalesce(item_kind, '') AS item_kind
FROM catalog_rows
