"""Tests for the Parquet compression of ingested deliveries."""

import pyarrow.parquet as pq

from ledgerloom.sources.deliveries import ingest
from tests.support import to_sorted_tuples


def test_stored_and_quarantined_rows_use_zstd_unless_codec_is_configured(
    spark, configure, tmp_path
):
    # Synthetic input: one valid JSON line and one truncated line.
    lines_df = spark.createDataFrame(
        [('{"member_id":1}', "a"), ('{"member_id":2', "a")], ["line", "source_file"]
    )
    for codec, settings in ("ZSTD", {}), (
        "GZIP",
        {"spark.sql.parquet.compression.codec": "gzip"},
    ):
        configure(settings)
        result_df = ingest(lines_df, "members", str(tmp_path / codec))
        assert to_sorted_tuples(result_df.select("outcome", "member_id")) == [
            ("quarantined", None),
            ("stored", 1),
        ]
        files = tmp_path.glob(f"{codec}/*/*.parquet")
        assert [
            pq.read_metadata(path).row_group(0).column(0).compression for path in files
        ] == [codec, codec]
