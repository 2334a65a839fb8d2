SELECT row_no,
       regexp_replace(item_code, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS stripped_code
FROM request_rows
