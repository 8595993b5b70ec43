-- uses: described_cleared
SELECT ledger_id,
       if(direction = 'Inbound' AND NOT regexp_matches(lower(description), 'ebay|airbnb')
          AND regexp_matches(lower(description),
              'stripe|shopify|checkout\.com|paypal|amazon|amzn|klarna|braintree|bogcommerce|square|auth\.net|'
              || 'woocommerce|cratejoy|authorize\.net|chargify|chargebee|recurly|profitwell|chartmogul|xzuora|'
              || 'fusebill|aria|magento|prestashop'), 1, 0) AS valid_psp_revenue_terms
FROM described_cleared
