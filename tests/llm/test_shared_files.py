"""Files that tasks share: whole after a write, and opened with the session's settings where the store is S3."""

from pyarrow import fs

from dailybars.llm.common import read_shared, shared_file_system, store_settings, write_shared
from dailybars.sources.roots import StorageRoot
from dailybars.workspace import new_run_dir


def test_s3_stores_get_the_settings_of_their_bucket(spark, monkeypatch):
    # invented credentials
    monkeypatch.setenv("TEST_STORE_KEY", "some-key")
    monkeypatch.setenv("TEST_STORE_SECRET", "some-secret")
    StorageRoot("s3a://shared-work/runs", "http://store.example:9000", "eu-test-1", "TEST_STORE_KEY", "TEST_STORE_SECRET").apply(spark)
    system, path = shared_file_system("s3a://shared-work/runs/a.tokens", store_settings(spark))
    assert path == "shared-work/runs/a.tokens"
    assert system == fs.S3FileSystem(access_key="some-key", secret_key="some-secret", region="eu-test-1", scheme="http",
                                     endpoint_override="store.example:9000", force_virtual_addressing=True)
    other, _ = shared_file_system("s3a://elsewhere/a", store_settings(spark) | {"endpoint.region": "eu-test-2"})
    assert other.region == "eu-test-2" and other != system


def test_files_are_written_whole_and_again(spark):
    path, settings = f"{new_run_dir(spark, 'files')}/a.bin", store_settings(spark)
    for content in (b"first", b"second"):
        write_shared(path, content, settings)
        assert read_shared(path, settings) == content
    system, inner = shared_file_system(path, settings)
    assert len(system.get_file_info(fs.FileSelector(inner.rpartition("/")[0]))) == 1
