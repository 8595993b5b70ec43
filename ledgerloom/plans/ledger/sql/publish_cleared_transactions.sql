-- uses: classify_cleared_full
SELECT * EXCLUDE (bank_account_number, bank_reference, bank_sort_code, gl_items_json, xero, sage, quickbooks,
                  freeagent, mca, invoice, energy, insurance, telephone, valid_psp_revenue_terms)
FROM classify_cleared_full
