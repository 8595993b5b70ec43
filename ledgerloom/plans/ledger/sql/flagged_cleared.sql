-- uses: flagged_versions
SELECT * FROM flagged_versions WHERE is_latest
