-- uses: flagged_cleared, card_network_lookup
SELECT ledger_id, coalesce(if(is_purchase, amt_interchange_val::DOUBLE, NULL), tariff_revenue) AS house_revenue,
       revenue_category
FROM flagged_cleared JOIN card_network_lookup USING (ledger_id)
