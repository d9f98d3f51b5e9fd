"""Addresses of shared folders, as Spark and Arrow spell them."""

import pytest

from marketpulse.llm import files


@pytest.mark.parametrize(
    "spark_address, expected",
    [
        ("s3a://bucket/run/part-0", "s3://bucket/run/part-0"),
        ("s3n://bucket/run", "s3://bucket/run"),
        ("s3://bucket/s3a://x", "s3://bucket/s3a://x"),
        ("file:/tmp/run", "file:///tmp/run"),
        ("file:///tmp/run", "file:///tmp/run"),
        ("hdfs://names/run", "hdfs://names/run"),
    ],
)
def test_addresses(spark_address, expected):
    assert files.arrow_address(spark_address) == expected


def test_written_file_is_read_back(tmp_path):
    with files.create(f"file:{tmp_path}/new/part-0") as out:
        out.write(b"abc")
    with files.random_access(f"{tmp_path}/new/part-0") as found:
        assert found.read() == b"abc"
