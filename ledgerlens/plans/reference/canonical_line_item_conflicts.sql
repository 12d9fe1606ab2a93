-- canonical_line_item_conflicts: reference result over the typed ledger.
SELECT line_item_id, count(*)::BIGINT AS canonical_ids, list_sort(list(canonical_line_item_id)) AS canonical_line_item_ids
FROM (SELECT DISTINCT line_item_id, canonical_line_item_id FROM line_item
      WHERE line_item_id IS NOT NULL AND canonical_line_item_id IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
