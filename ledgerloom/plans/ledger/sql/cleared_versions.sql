-- uses: latest_versions
SELECT * FROM latest_versions WHERE status = 'CLEARED' AND issuer = 'HOUSE'
