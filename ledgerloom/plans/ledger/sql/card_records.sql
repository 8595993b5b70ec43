SELECT DISTINCT ON (account_id, card.serial_number)
       account_id, card.serial_number AS card_serial_no,
       card.card_activation_date AS actual_card_activation_date, card.card_status
FROM (SELECT account_id, unnest(cards) AS card, generate_subscripts(cards, 1) AS place FROM accounts)
WHERE card.serial_number IS NOT NULL
ORDER BY place DESC
