"""Check that Python worker memory stays bounded regardless of the number of documents in a task."""

import tracemalloc

import pyarrow as pa

from ledgerloom.sources.catalog_yaml import _map_rows
from ledgerloom.sources.files import _write_files
from tests.support import to_sorted_tuples


def test_converted_documents_do_not_accumulate_in_memory(spark):
    def convert(id: int) -> dict:
        tracemalloc.start()
        allocated_bytes = tracemalloc.get_traced_memory()[0]
        if id == 999:
            tracemalloc.stop()
        return {"id": id, "held": allocated_bytes, "text": str(id).ljust(20_000)}

    converted_df = _map_rows(
        spark.range(0, 1000, 1, 1), convert, "id long, held long, text string"
    )
    ids, memory_usage = zip(*to_sorted_tuples(converted_df.select("id", "held")))
    assert (
        ids == tuple(range(1000))
        and max(memory_usage[100:]) - min(memory_usage[100:]) < 5_000_000
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts_df = spark.range(0, 400, 1, 1).selectExpr(
        "rpad(string(id), 50000) AS file_text"
    )
    assert (
        max(
            size
            for (size,) in to_sorted_tuples(
                texts_df.mapInArrow(get_batch_sizes, "size long")
            )
        )
        < 5_000_000
    )


def test_write_files_has_bounded_peak_memory(tmp_path):
    batch = pa.record_batch(
        {"file_path": [f"{n}.sql" for n in range(100)], "text": ["x" * 100_000] * 100}
    )
    tracemalloc.start()
    try:
        (result_batch,) = _write_files(tmp_path.as_uri(), iter([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result_batch.to_pydict() == {"files": [100]} and peak_bytes < 2_000_000
