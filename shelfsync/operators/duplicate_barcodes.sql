-- Barcodes on two or more items.
SELECT barcode, CAST(COUNT(*) AS BIGINT) AS item_count, list_sort(list(item_id)) AS item_ids FROM item_records WHERE barcode IS NOT NULL GROUP BY barcode HAVING COUNT(*) >= 2
