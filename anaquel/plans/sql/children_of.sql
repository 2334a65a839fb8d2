-- uses: deactivation_transitions
SELECT * FROM item_family
WHERE class_id IN (SELECT record_id FROM deactivation_transitions WHERE table_name = 'item_class')
