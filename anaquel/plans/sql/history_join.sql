SELECT h.item_id, h.version_no, h.item_code, h.item_name, i.item_type, i.process,
       coalesce(h.asset_kind, i.asset_kind) AS asset_kind, i.classification_id, i.active, i.unit_id,
       h.modified_by AS registered_by, i.search_text, h.registered_at, i.parent_item_id,
       i.annulled_at, i.annul_reason, i.annulled_by, h.verified, i.provisional, i.family_id
FROM item_history h JOIN item_master i ON i.item_id = h.item_id
