SELECT item_id, '''' || item_id || '''' AS id_item,
       coalesce('''' || replace(item_code, '''', '''''') || '''', 'NULL') AS cod_item,
       coalesce('''' || replace(item_name, '''', '''''') || '''', 'NULL') AS nomb_item,
       coalesce('''' || active || '''', 'NULL') AS activo_item,
       coalesce('''' || strftime(registered_at, '%Y-%m-%d %H:%M:%S.%f') || '''', 'NULL')
           AS sys_fech_registro
FROM item_master
