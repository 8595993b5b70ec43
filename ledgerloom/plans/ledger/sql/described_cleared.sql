-- uses: described_versions
SELECT * FROM described_versions WHERE is_latest AND is_cleared
