SELECT row_no,
       CASE item_kind WHEN 'SUMINISTROS' THEN 'SU' WHEN 'ACTIVOS FIJOS' THEN 'AF' ELSE item_kind END
           AS item_kind
FROM catalog_rows
