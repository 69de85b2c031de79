"""Test that the session's storage settings propagate to tasks. All keys and hosts are fake."""

import pytest

from duebook.errors import DuebookError
from duebook.sources import storage
from duebook.sources.access import to_arrow_location


@pytest.fixture
def settings(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.access.key", "made-up-key")
    session.conf.set("fs.s3a.secret.key", "made-up-secret")
    session.conf.set("fs.s3a.bucket.feeds.endpoint", "store.example.org")
    session.conf.set(
        "fs.azure.account.key.firm.blob.core.windows.net", "made-up-secret"
    )
    return lambda prefix: storage.hadoop_settings(session, prefix)


def test_propagates_s3_credentials_and_bucket_endpoint(settings):
    location = to_arrow_location("s3a://feeds/raw/day 1/", settings)

    assert (location.system, location.path) == ("S3FileSystem", "feeds/raw/day 1")
    assert location.options == {
        "access_key": "made-up-key",
        "secret_key": "made-up-secret",
        "endpoint_override": "store.example.org",
    }
    assert "secret" not in repr(location)


def test_propagates_azure_account_key(settings):
    location = to_arrow_location(
        "wasbs://feeds@firm.blob.core.windows.net/raw", settings
    )

    assert location.path == "feeds/raw"
    assert location.options == {"account_name": "firm", "account_key": "made-up-secret"}


def test_rejects_unsupported_filesystem(settings):
    with pytest.raises(DuebookError, match="tasks cannot open ftp://example.org/raw"):
        to_arrow_location("ftp://example.org/raw", settings)
