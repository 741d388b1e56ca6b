"""Tests for the size of the Arrow batches that the end-to-end pipeline sends to Python workers."""

from plyscope.operators import splitting
from plyscope.queries.archives import archive_to_rating_report
from tests.samples import write_data_folder


def test_splitter_arrow_batch_size_is_bounded_for_large_blocks(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "batches.log"
    original_records = splitting._records

    def log_batch_size(batch):
        with log_path.open("a") as log_file:
            print(batch.nbytes, file=log_file)
        return batch

    monkeypatch.setattr(
        splitting,
        "_records",
        lambda batches: original_records(map(log_batch_size, batches)),
    )
    # A synthetic game, padded with a long blank line.
    content = b'[Event "?"]\n\n1. e4 *\n' + b" " * 500_000 + b"\n"
    blocks = [
        {"archive_id": 1, "block_no": block_no, "content": content}
        for block_no in range(16)
    ]
    (tmp_path / "data").mkdir()
    archive_to_rating_report(
        spark, write_data_folder(tmp_path / "data", archive_blocks=blocks)
    )
    batch_sizes = list(map(int, log_path.read_text().split()))
    assert sum(batch_sizes) >= 16 * len(content) and max(batch_sizes) < 3_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
