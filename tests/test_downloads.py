"""Tests for the disk usage of recipient downloads."""

import gzip

from adloom.plans import recipients
from adloom.sharing import serving
from tests.compare import uri_to_path
from tests.sessions import recorded_writes


def test_download_is_compressed_and_not_reshuffled_per_format(spark, schema, odd_dir):
    with recorded_writes() as plans:
        recipients.recipient_download(spark, odd_dir, schema_name=schema.name)
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)
    for file_format in serving.DOWNLOAD_FORMATS:
        paths = list(uri_to_path(schema.location).rglob(f"part-*.{file_format}*"))
        assert paths and all(
            b"exposure_id" in gzip.decompress(p.read_bytes()) for p in paths
        )
