SELECT item_id AS id_item, item_code AS cod_item, item_name AS nomb_item, active AS activo_item,
       registered_at AS sys_fech_registro
FROM item_master
