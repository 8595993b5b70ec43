SELECT DISTINCT ON (txn_id) * FROM card_clearings ORDER BY clearing_id DESC
